WITH counts AS ({{item_window_counts}}), gains AS (
    SELECT later.*, coalesce(earlier.cnt, 0) AS previous_cnt, later.cnt - previous_cnt AS gain
    FROM counts AS later
    LEFT JOIN counts AS earlier
      ON earlier.item_id = later.item_id AND earlier.window_end = later.window_end - INTERVAL 1 HOUR
)
SELECT window_end,
       row_number() OVER (PARTITION BY window_end ORDER BY gain DESC, item_id)::INTEGER AS rank,
       item_id, cnt, previous_cnt, gain
FROM gains
WHERE gain > 0
QUALIFY rank <= 3
