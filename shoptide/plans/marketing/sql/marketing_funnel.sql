WITH steps AS (
    SELECT *, min(epoch_ms) FILTER (behavior = 'CLICK') OVER (PARTITION BY channel, user_id) AS t1
    FROM marketing_event
    WHERE user_id IS NOT NULL AND epoch_ms IS NOT NULL
), downloads AS (
    SELECT *, min(epoch_ms) FILTER (behavior = 'DOWNLOAD' AND epoch_ms >= t1)
                  OVER (PARTITION BY channel, user_id) AS t2
    FROM steps
), installs AS (
    SELECT *, min(epoch_ms) FILTER (behavior = 'INSTALL' AND epoch_ms >= t2)
                  OVER (PARTITION BY channel, user_id) AS t3
    FROM downloads
)
SELECT channel, count(DISTINCT user_id) AS clicked,
       count(DISTINCT user_id) FILTER (t2 IS NOT NULL) AS downloaded,
       count(DISTINCT user_id) FILTER (t3 IS NOT NULL) AS installed,
       count(DISTINCT user_id) FILTER (behavior = 'UNINSTALL' AND epoch_ms >= t3) AS uninstalled,
       installed / clicked AS install_rate
FROM installs
WHERE t1 IS NOT NULL
GROUP BY channel
