SELECT hour_end AS window_end,
       count(DISTINCT list_reduce(
           [ascii(symbol)::BIGINT FOR symbol IN string_split(user_id::VARCHAR, '')],
           lambda so_far, code: (so_far * 61 + code) % (1 << 29)
       )) AS uv
FROM ({{timed_views}})
WHERE user_id IS NOT NULL
GROUP BY hour_end
