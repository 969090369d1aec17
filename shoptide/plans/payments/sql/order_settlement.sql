WITH known AS (
    SELECT order_id FROM order_event UNION SELECT order_id FROM sub_order
), amounts AS (
    SELECT order_id, sum(price * quantity)::BIGINT AS amount FROM sub_order GROUP BY order_id
), paid AS (
    SELECT DISTINCT order_id, tx_id, tx_id IN (SELECT tx_id FROM receipt) AS is_received
    FROM order_event
    WHERE event_type = 'pay' AND tx_id <> ''
)
SELECT order_id, amount, count(tx_id) AS tx_count, count(*) FILTER (is_received) AS received_count,
       CASE
           WHEN tx_count = 0 THEN 'no_transaction'
           WHEN received_count = 0 THEN 'not_received'
           WHEN received_count = 1 THEN 'settled'
           ELSE 'overpaid'
       END AS status
FROM known LEFT JOIN amounts USING (order_id) LEFT JOIN paid USING (order_id)
WHERE order_id IS NOT NULL
GROUP BY order_id, amount
