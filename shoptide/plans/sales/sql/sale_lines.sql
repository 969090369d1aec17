-- The order lines that can be valued and dated, with their value and their shop day.
SELECT *, price * quantity AS amount,
       (make_timestamp(epoch_ms * 1000) + INTERVAL 8 HOURS)::DATE AS day,
       day - INTERVAL 8 HOURS AS window_start
FROM sub_order
WHERE order_id IS NOT NULL AND site_id IS NOT NULL AND amount IS NOT NULL AND epoch_ms IS NOT NULL
