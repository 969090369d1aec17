WITH user_behavior AS (
    SELECT *, epoch(ts)::BIGINT AS epoch_s FROM ({{ingest_user_behavior}})
)
SELECT * FROM ({{hot_items}})
