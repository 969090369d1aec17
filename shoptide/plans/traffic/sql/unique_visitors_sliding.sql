SELECT window_end, count(*) AS pv, count(DISTINCT user_id) AS uv, pv / uv AS pv_per_visitor
FROM ({{windowed_views}})
WHERE user_id IS NOT NULL
GROUP BY window_end
