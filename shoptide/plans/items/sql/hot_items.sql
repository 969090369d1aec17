SELECT window_end,
       row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id)::INTEGER AS rank,
       item_id, cnt
FROM ({{item_window_counts}})
QUALIFY rank <= 3
