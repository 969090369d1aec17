SELECT DISTINCT window_start, site_id,
       make_timestamp(floor(epoch_ms / 1000)::BIGINT * 1000000) AS second_ts,
       count(DISTINCT order_id) OVER so_far AS order_count, count(*) OVER so_far AS sub_order_count,
       sum(quantity) OVER so_far::BIGINT AS quantity_sum, sum(amount) OVER so_far::BIGINT AS gmv
FROM ({{sale_lines}})
WINDOW so_far AS (PARTITION BY day, site_id ORDER BY floor(epoch_ms / 1000))
