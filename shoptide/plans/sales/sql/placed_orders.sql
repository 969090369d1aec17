-- Each order with the user and the second of its first line.
SELECT order_id, user_id, make_timestamp(floor(epoch_ms / 1000)::BIGINT * 1000000) AS order_ts
FROM sub_order
WHERE order_id IS NOT NULL AND user_id IS NOT NULL AND epoch_ms IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY epoch_ms, seq) = 1
