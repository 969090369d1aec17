SELECT day,
       CASE grouping(site_id, city_id, warehouse_id)
           WHEN 0 THEN 'warehouse' WHEN 1 THEN 'city' WHEN 3 THEN 'site' ELSE 'total'
       END AS level,
       site_id, city_id, warehouse_id, count(DISTINCT order_id) AS order_count,
       count(*) AS sub_order_count, sum(quantity)::BIGINT AS quantity_sum,
       sum(amount)::BIGINT AS gmv
FROM ({{sale_lines}})
GROUP BY day, ROLLUP (site_id, city_id, warehouse_id)
