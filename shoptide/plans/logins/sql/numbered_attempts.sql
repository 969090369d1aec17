-- Each usable login attempt with its position among those of its user.
SELECT *, event_type IS NOT DISTINCT FROM 'fail' AS failed, make_timestamp(epoch_s * 1000000) AS ts,
       row_number() OVER (PARTITION BY user_id ORDER BY seq) AS by_arrival,
       row_number() OVER (PARTITION BY user_id ORDER BY epoch_s, seq) AS by_time
FROM login_event
WHERE user_id IS NOT NULL AND epoch_s IS NOT NULL
