WITH counts AS (
    SELECT date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end, split_part(url, '?', 1) AS page,
           count(*) AS cnt, count(DISTINCT ip) AS ip_count
    FROM ({{decoded_requests}})
    WHERE NOT regexp_matches(
        translate(page, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '\.(js|css|ico|png|jpg|gif|svg|woff2)$'
    )
    GROUP BY ALL
)
SELECT window_end,
       row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, page)::INTEGER AS rank,
       page, cnt, ip_count
FROM counts
QUALIFY rank <= 5
