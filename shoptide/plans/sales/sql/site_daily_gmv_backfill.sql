SELECT window_start, site_id, arg_min(site_name, seq) FILTER (site_name IS NOT NULL) AS site_name,
       count(DISTINCT order_id) AS order_count, count(*) AS sub_order_count,
       sum(quantity)::BIGINT AS quantity_sum, sum(amount)::BIGINT AS gmv
FROM ({{sale_lines}})
GROUP BY window_start, site_id
