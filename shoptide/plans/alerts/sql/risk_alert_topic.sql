WITH attempts AS ({{numbered_attempts}}),
     alerts(kind, seq, owner, epoch_s, message) AS (
         SELECT 'login_fail', two.seq, two.user_id, two.epoch_s, 'login fail in 2 seconds.'
         FROM attempts AS one
         JOIN attempts AS two ON two.user_id = one.user_id AND two.by_arrival = one.by_arrival + 1
         WHERE one.failed AND two.failed AND two.epoch_s < one.epoch_s + 2
         UNION ALL
         SELECT 'ad_blacklist', seq, user_id, epoch_s, 'Click over 100 times today.'
         FROM ({{numbered_clicks}})
         WHERE by_arrival = 101
         UNION ALL
         SELECT 'order_timeout', seq, created.order_id, epoch_s, msg
         FROM ({{order_timeout_pattern}})
         JOIN order_event AS created ON seq = create_seq
         WHERE status = 'timeout'
     )
SELECT kind, seq, owner::VARCHAR AS message_key,
       concat_ws(',', kind, seq, owner, epoch_s, message) AS value
FROM alerts
