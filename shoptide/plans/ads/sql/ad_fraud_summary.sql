SELECT DATE '1970-01-01' + day_number AS day, ad_id, count(*) AS click_count,
       count(*) FILTER (by_time <= 100) AS kept_count,
       count(*) FILTER (by_time > 100) AS dropped_count,
       count(DISTINCT user_id) AS user_count,
       count(*) FILTER (by_time = 101) AS blacklisted_users
FROM ({{numbered_clicks}})
GROUP BY ALL
