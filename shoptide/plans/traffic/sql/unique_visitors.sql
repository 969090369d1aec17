SELECT hour_end AS window_end, count(DISTINCT user_id) AS uv
FROM ({{timed_views}})
WHERE user_id IS NOT NULL
GROUP BY ALL
