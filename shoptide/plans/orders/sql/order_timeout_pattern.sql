WITH judged AS (
    SELECT seq, order_id,
           EXISTS (
               FROM order_event AS pay
               WHERE pay.event_type = 'pay' AND pay.order_id = created.order_id
                 AND (pay.epoch_s, pay.seq) > (created.epoch_s, created.seq)
                 AND pay.epoch_s < created.epoch_s + 900
           ) AS is_paid
    FROM order_event AS created
    WHERE event_type = 'create' AND order_id IS NOT NULL AND epoch_s IS NOT NULL
)
SELECT seq AS create_seq, order_id, CASE WHEN is_paid THEN 'paid' ELSE 'timeout' END AS status,
       CASE WHEN is_paid THEN 'payed successfully' ELSE 'timeout' END AS msg
FROM judged
