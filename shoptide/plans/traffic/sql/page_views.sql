SELECT hour_end AS window_end, count(*) AS pv
FROM ({{timed_views}})
GROUP BY ALL
