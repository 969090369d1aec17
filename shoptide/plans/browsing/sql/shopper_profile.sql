WITH browsing AS (FROM user_behavior WHERE epoch_s IS NOT NULL),
     clicks AS (FROM ad_click WHERE epoch_s IS NOT NULL),
     logins AS (FROM login_event WHERE epoch_s IS NOT NULL),
     lines AS (
         FROM sub_order
         WHERE epoch_ms IS NOT NULL AND order_id IS NOT NULL AND site_id IS NOT NULL
           AND price IS NOT NULL AND quantity IS NOT NULL
     ),
     users AS (
         SELECT user_id AS id, min(epoch_s) AS first_s, max(epoch_s) AS last_s
         FROM (
             SELECT user_id, epoch_s FROM browsing
             UNION ALL SELECT user_id, epoch_s FROM clicks
             UNION ALL SELECT user_id, epoch_s FROM logins
             UNION ALL SELECT user_id, floor(epoch_ms / 1000)::BIGINT FROM lines
         )
         WHERE user_id IS NOT NULL
         GROUP BY user_id
     )
SELECT id AS user_id,
       make_timestamp(first_s * 1000000) AS first_ts,
       make_timestamp(last_s * 1000000) AS last_ts,
       (SELECT count(*) FROM browsing WHERE user_id = id AND behavior = 'pv') AS pv,
       (SELECT count(*) FROM browsing WHERE user_id = id AND behavior = 'cart') AS cart_count,
       (SELECT count(*) FROM browsing WHERE user_id = id AND behavior = 'buy') AS buy_count,
       (SELECT category_id FROM browsing
        WHERE user_id = id AND behavior = 'pv' AND category_id IS NOT NULL
        GROUP BY category_id ORDER BY count(*) DESC, category_id LIMIT 1) AS top_category_id,
       (SELECT count(*) FROM clicks WHERE user_id = id) AS click_count,
       (SELECT count(*) FROM logins WHERE user_id = id AND event_type = 'fail') AS login_fail_count,
       (SELECT count(DISTINCT order_id) FROM lines WHERE user_id = id) AS order_count,
       (SELECT coalesce(sum(price * quantity), 0)::BIGINT FROM lines WHERE user_id = id) AS gmv
FROM users
