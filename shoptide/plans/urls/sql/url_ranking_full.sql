WITH counts AS (
    SELECT make_timestamp((floor(epoch_s / 5)::BIGINT + step) * 5 * 1000000) AS window_end,
           url, count(*) AS cnt
    FROM ({{decoded_requests}}), range(1, 121) AS steps(step)
    GROUP BY ALL
)
SELECT window_end,
       row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, url)::INTEGER AS rank,
       url, cnt
FROM counts
