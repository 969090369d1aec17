WITH pairs AS (
    SELECT item_id, lead(item_id) OVER path AS next_item_id,
           lead(epoch_s) OVER path - epoch_s AS gap
    FROM ({{timed_views}})
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL
    WINDOW path AS (PARTITION BY user_id ORDER BY epoch_s, seq)
)
SELECT item_id, next_item_id, count(*) AS cnt
FROM pairs
WHERE item_id <> next_item_id AND gap <= 1800
GROUP BY ALL
