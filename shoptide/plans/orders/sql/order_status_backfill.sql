SELECT order_id,
       make_timestamp(min(epoch_s) FILTER (event_type = 'create') * 1000000) AS create_ts,
       make_timestamp(min(epoch_s) FILTER (event_type = 'pay') * 1000000) AS pay_ts,
       date_diff('second', create_ts, pay_ts) AS pay_delay_s,
       CASE
           WHEN create_ts IS NULL THEN 'missing_create'
           WHEN pay_ts IS NULL THEN 'timeout'
           WHEN pay_delay_s < 900 THEN 'paid'
           ELSE 'paid_late'
       END AS status
FROM order_event
WHERE order_id IS NOT NULL AND epoch_s IS NOT NULL AND event_type IN ('create', 'pay')
GROUP BY order_id
