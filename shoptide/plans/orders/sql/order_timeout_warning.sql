SELECT order_id, CASE WHEN pay_delay_s <= 900 THEN 'paid' ELSE 'timeout' END AS status,
       CASE WHEN pay_delay_s <= 900 THEN 'order payed successfully' ELSE 'order timeout' END AS msg,
       create_ts + INTERVAL 900 SECONDS AS deadline
FROM ({{order_status_backfill}})
WHERE create_ts IS NOT NULL
