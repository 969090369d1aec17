WITH visits AS (
    SELECT DISTINCT shop_day, user_id FROM ({{timed_views}}) WHERE user_id IS NOT NULL
)
SELECT shop_day AS day, count(*) AS uv,
       count(*) FILTER (NOT EXISTS (
           FROM visits WHERE user_id = today.user_id AND shop_day < today.shop_day
       )) AS new_visitors,
       count(*) FILTER (EXISTS (
           FROM visits WHERE user_id = today.user_id AND shop_day = today.shop_day - 1
       )) AS retained_visitors
FROM visits AS today
GROUP BY shop_day
