WITH sub_order AS MATERIALIZED ({{decoded_messages}})
SELECT * FROM ({{site_daily_gmv_backfill}})
