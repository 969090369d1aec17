WITH totals AS (
    SELECT day, site_id, merchandise_id, sum(quantity)::BIGINT AS quantity_sum,
           sum(amount)::BIGINT AS gmv
    FROM ({{sale_lines}})
    WHERE merchandise_id IS NOT NULL
    GROUP BY ALL
)
SELECT day, site_id, row_number() OVER board::INTEGER AS rank, merchandise_id, quantity_sum, gmv
FROM totals
WINDOW board AS (PARTITION BY day, site_id ORDER BY quantity_sum DESC, merchandise_id)
QUALIFY rank <= 10
