SELECT order_id, placed.user_id, order_ts, ad_id, ts AS click_ts
FROM ({{placed_orders}}) AS placed
LEFT JOIN ({{ad_click_cap}}) AS kept
  ON kept.user_id = placed.user_id AND ts BETWEEN order_ts - INTERVAL 1 HOUR AND order_ts
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ts DESC, seq DESC) = 1
