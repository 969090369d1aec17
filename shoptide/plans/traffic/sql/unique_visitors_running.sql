SELECT hour_end AS window_end, user_id, min(seq) AS seq,
       row_number() OVER (PARTITION BY hour_end ORDER BY min(seq)) AS uv
FROM ({{timed_views}})
WHERE user_id IS NOT NULL
GROUP BY hour_end, user_id
