WITH windowed AS (
    SELECT make_timestamp((floor(epoch_ms / 10000)::BIGINT + step) * 10 * 1000000) AS window_end,
           channel, behavior
    FROM marketing_event, range(1, 361) AS steps(step)
    WHERE epoch_ms IS NOT NULL AND behavior IS DISTINCT FROM 'UNINSTALL'
)
SELECT window_end - INTERVAL 1 HOUR AS window_start, window_end, channel, behavior, count(*) AS cnt
FROM windowed
GROUP BY ALL
