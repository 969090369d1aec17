SELECT user_id, first_fail_ts, last_fail_ts,
       format('login fail in 2 seconds for {} times', fail_count) AS msg, fail_count
FROM ({{failure_bursts}})
