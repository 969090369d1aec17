WITH gaps AS (
    SELECT *, epoch_s - lag(epoch_s) OVER (PARTITION BY user_id ORDER BY epoch_s, seq) AS gap
    FROM user_behavior
    WHERE user_id IS NOT NULL AND epoch_s IS NOT NULL
), numbered AS (
    SELECT *,
           count(*) FILTER (gap > 1800) OVER (PARTITION BY user_id ORDER BY epoch_s, seq) AS visit
    FROM gaps
)
SELECT user_id, make_timestamp(min(epoch_s) * 1000000) AS first_ts,
       make_timestamp(max(epoch_s) * 1000000) AS last_ts, count(*) AS event_count,
       count(*) FILTER (behavior = 'pv') AS pv, count(*) FILTER (behavior = 'buy') AS buy_count
FROM numbered
GROUP BY user_id, visit
