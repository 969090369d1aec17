SELECT day, site_id, sum(amount)::BIGINT AS gmv,
       sum(CASE WHEN status = 'paid' THEN amount ELSE 0 END)::BIGINT AS paid_gmv,
       sum(CASE WHEN status = 'paid_late' THEN amount ELSE 0 END)::BIGINT AS late_gmv,
       sum(CASE WHEN status = 'timeout' THEN amount ELSE 0 END)::BIGINT AS timeout_gmv,
       sum(CASE WHEN create_ts IS NULL THEN amount ELSE 0 END)::BIGINT AS unknown_gmv
FROM ({{sale_lines}}) AS sold LEFT JOIN ({{order_status_backfill}}) AS judged USING (order_id)
GROUP BY ALL
