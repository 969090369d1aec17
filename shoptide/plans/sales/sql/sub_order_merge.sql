WITH versions AS (
    SELECT *, false AS from_message FROM sub_order
    UNION ALL BY NAME
    SELECT *, true AS from_message FROM ({{decoded_messages}})
)
SELECT sub_order_id, order_id, site_id, price, quantity, order_status,
       make_timestamp(epoch_ms * 1000) AS ts,
       CASE
           WHEN bool_and(from_message) OVER (PARTITION BY sub_order_id) THEN 'inserted'
           WHEN from_message THEN 'updated'
           ELSE 'kept'
       END AS action
FROM versions
WHERE sub_order_id IS NOT NULL AND epoch_ms IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY sub_order_id ORDER BY epoch_ms DESC, from_message DESC, seq DESC
) = 1
