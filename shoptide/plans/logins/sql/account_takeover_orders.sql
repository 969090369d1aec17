WITH suspect AS (
    SELECT user_id, seq, ts, ip
    FROM ({{numbered_attempts}})
    WINDOW tries AS (PARTITION BY user_id ORDER BY by_time)
    QUALIFY event_type = 'success' AND lag(failed, 1) OVER tries AND lag(failed, 2) OVER tries
        AND lag(epoch_s, 1) OVER tries - lag(epoch_s, 2) OVER tries < 2
)
SELECT order_id, user_id, order_ts, ts AS login_ts, ip
FROM ({{placed_orders}}) JOIN suspect USING (user_id)
WHERE ts BETWEEN order_ts - INTERVAL 1 HOUR AND order_ts
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ts DESC, seq DESC) = 1
