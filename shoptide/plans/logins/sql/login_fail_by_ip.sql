SELECT make_timestamp((floor(epoch_s / 600)::BIGINT + 1) * 600 * 1000000) AS window_end, ip,
       count(DISTINCT user_id) AS user_count, count(*) AS fail_count,
       min(ts) AS first_fail_ts, max(ts) AS last_fail_ts
FROM ({{numbered_attempts}})
WHERE failed AND ip NOT IN ('', 'unknown')
GROUP BY ALL
HAVING user_count >= 5
