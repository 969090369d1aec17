WITH hits AS (
    SELECT url, epoch_s, max(epoch_s) OVER (ORDER BY seq) AS newest_s
    FROM ({{decoded_requests}})
), counts AS (
    SELECT (floor(epoch_s / 5)::BIGINT + step) * 5 AS end_s, url, count(*) AS cnt
    FROM hits, range(1, 121) AS steps(step)
    WHERE newest_s < end_s + 61
    GROUP BY ALL
)
SELECT make_timestamp(end_s * 1000000) AS window_end,
       row_number() OVER (PARTITION BY end_s ORDER BY cnt DESC, url)::INTEGER AS rank,
       url, cnt
FROM counts
QUALIFY rank <= 5
