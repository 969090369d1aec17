-- Each usable click with its number among those of its user, ad and UTC day.
SELECT *, floor(epoch_s / 86400)::INTEGER AS day_number,
       row_number() OVER (PARTITION BY user_id, ad_id, day_number ORDER BY seq) AS by_arrival,
       row_number() OVER (PARTITION BY user_id, ad_id, day_number ORDER BY epoch_s, seq) AS by_time
FROM ad_click
WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND epoch_s IS NOT NULL
