SELECT window_end,
       concat_ws(
           chr(10),
           '时间：' || strftime(window_end, '%Y-%m-%d %H:%M:%S.0'),
           string_agg(format('No{}: 商品ID={} 浏览量={}', rank, item_id, cnt), chr(10) ORDER BY rank),
           repeat('=', 34)
       ) AS report
FROM ({{hot_items}})
GROUP BY window_end
