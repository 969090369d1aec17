SELECT seq, user_id, ad_id, province, city, make_timestamp(epoch_s * 1000000) AS ts
FROM ({{numbered_clicks}})
WHERE by_time <= 100
