SELECT window_end, item_id, count(*) AS cnt
FROM ({{windowed_views}})
WHERE item_id IS NOT NULL
GROUP BY ALL
