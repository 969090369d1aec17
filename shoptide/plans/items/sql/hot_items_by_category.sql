WITH counts AS (
    SELECT window_end, category_id, item_id, count(*) AS cnt
    FROM ({{windowed_views}})
    WHERE item_id IS NOT NULL
    GROUP BY ALL
)
SELECT window_end, category_id, row_number() OVER board::INTEGER AS rank, item_id, cnt
FROM counts
WINDOW board AS (PARTITION BY window_end, category_id ORDER BY cnt DESC, item_id)
QUALIFY rank <= 3
