WITH steps AS (
    SELECT *, row_number() OVER (ORDER BY epoch_s, seq) AS step
    FROM user_behavior
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND epoch_s IS NOT NULL
), viewed AS (
    SELECT * FROM steps WHERE behavior = 'pv'
    QUALIFY step = min(step) OVER (PARTITION BY user_id, item_id)
), carted AS (
    SELECT user_id, item_id, min(steps.step) AS step
    FROM viewed JOIN steps USING (user_id, item_id)
    WHERE steps.behavior = 'cart' AND steps.step > viewed.step
    GROUP BY ALL
), bought AS (
    SELECT user_id, item_id, min(steps.step) AS step
    FROM carted JOIN steps USING (user_id, item_id)
    WHERE steps.behavior = 'buy' AND steps.step > carted.step
    GROUP BY ALL
)
SELECT category_id, count(*) AS viewed, count(carted.step) AS carted, count(bought.step) AS bought
FROM viewed LEFT JOIN carted USING (user_id, item_id) LEFT JOIN bought USING (user_id, item_id)
GROUP BY category_id
