SELECT window_end,
       concat_ws(
           chr(10),
           '时间：' || strftime(window_end, '%Y-%m-%d %H:%M:%S.0'),
           string_agg(format('NO{}: URL={} 访问量={}', rank, url, cnt), chr(10) ORDER BY rank),
           repeat('=', 31)
       ) AS report
FROM ({{hot_urls}})
GROUP BY window_end
