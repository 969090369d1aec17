SELECT date_trunc('hour', create_ts) + INTERVAL 1 HOUR AS window_end, count(*) AS created,
       count(*) FILTER (status = 'paid') AS paid,
       count(*) FILTER (status = 'paid_late') AS paid_late,
       count(*) FILTER (status = 'timeout') AS unpaid,
       (paid_late + unpaid) / created AS timeout_rate,
       (sum(pay_delay_s) FILTER (status = 'paid'))::DOUBLE / paid AS mean_pay_delay_s
FROM ({{order_status_backfill}})
WHERE create_ts IS NOT NULL
GROUP BY window_end
