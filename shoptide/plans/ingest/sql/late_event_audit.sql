WITH arrivals AS (
    SELECT 'user_behavior' AS feed, seq, epoch_s FROM user_behavior
    UNION ALL SELECT 'ad_click', seq, epoch_s FROM ad_click
    UNION ALL SELECT 'login_event', seq, epoch_s FROM login_event
    UNION ALL SELECT 'order_event', seq, epoch_s FROM order_event
    UNION ALL SELECT 'receipt', seq, epoch_s FROM receipt
), measured AS (
    SELECT feed, epoch_s, max(epoch_s) OVER (PARTITION BY feed ORDER BY seq) - epoch_s AS behind
    FROM arrivals
    WHERE epoch_s IS NOT NULL
)
SELECT feed, make_timestamp((floor(epoch_s / 3600)::BIGINT + 1) * 3600 * 1000000) AS window_end,
       count(*) AS event_count,
       count(*) FILTER (behind > CASE feed WHEN 'login_event' THEN 5 ELSE 0 END) AS late_count,
       max(behind) AS max_behind_s
FROM measured
GROUP BY ALL
