SELECT user_id, ad_id, make_timestamp(epoch_s * 1000000) AS ts, 'Click over 100 times today.' AS msg
FROM ({{numbered_clicks}})
WHERE by_arrival = 101
