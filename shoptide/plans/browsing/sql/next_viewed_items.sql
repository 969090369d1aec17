SELECT item_id,
       row_number() OVER (PARTITION BY item_id ORDER BY cnt DESC, next_item_id)::INTEGER AS rank,
       next_item_id, cnt
FROM ({{item_moves}})
QUALIFY rank <= 3
