SELECT order_id, status,
       CASE status
           WHEN 'paid' THEN 'payed successfully'
           WHEN 'paid_late' THEN 'payed but already timeout'
           WHEN 'timeout' THEN 'order timeout'
           WHEN 'missing_create' THEN 'already payed but not found create log'
       END AS msg
FROM ({{order_status_backfill}})
