-- The page views that have a time, with the end of their hour and their shop day.
SELECT *, make_timestamp((floor(epoch_s / 3600)::BIGINT + 1) * 3600 * 1000000) AS hour_end,
       make_timestamp((epoch_s + 8 * 3600) * 1000000)::DATE AS shop_day
FROM user_behavior
WHERE behavior = 'pv' AND epoch_s IS NOT NULL
