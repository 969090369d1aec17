WITH counts AS (
    SELECT date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end, province, ad_id, count(*) AS cnt
    FROM ({{ad_click_cap}})
    GROUP BY ALL
)
SELECT window_end, province, row_number() OVER board::INTEGER AS rank, ad_id, cnt
FROM counts
WINDOW board AS (PARTITION BY window_end, province ORDER BY cnt DESC, ad_id)
QUALIFY rank <= 3
