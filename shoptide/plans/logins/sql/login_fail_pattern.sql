SELECT user_id, first_fail_ts, last_fail_ts, 'login fail!' AS msg
FROM ({{failure_pairs}})
WHERE rule = 'pattern'
