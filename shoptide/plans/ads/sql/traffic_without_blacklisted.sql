WITH marked AS (
    SELECT hour_end, user_id,
           NOT EXISTS (
               FROM ({{numbered_clicks}}) AS clicks
               WHERE by_time > 100 AND clicks.user_id = seen.user_id
                 AND day_number = floor(seen.epoch_s / 86400)
           ) AS is_clean
    FROM ({{timed_views}}) AS seen
    WHERE user_id IS NOT NULL
)
SELECT hour_end AS window_end, count(*) AS pv, count(DISTINCT user_id) AS uv,
       count(*) FILTER (is_clean) AS clean_pv, count(DISTINCT user_id) FILTER (is_clean) AS clean_uv
FROM marked
GROUP BY ALL
