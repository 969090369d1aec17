SELECT hour_end AS window_end, category_id, count(*) AS pv, count(DISTINCT user_id) AS uv
FROM ({{timed_views}})
GROUP BY ALL
