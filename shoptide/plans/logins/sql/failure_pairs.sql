WITH failures AS (
    SELECT rule, CASE rule WHEN 'consecutive' THEN by_arrival ELSE by_time END AS place,
           user_id, seq, ts
    FROM ({{numbered_attempts}}), (VALUES ('consecutive'), ('pattern')) AS rules(rule)
    WHERE failed
)
SELECT one.rule, one.seq AS first_seq, one.user_id, one.ts AS first_fail_ts,
       two.ts AS last_fail_ts, 2::BIGINT AS fail_count
FROM failures AS one
JOIN failures AS two
  ON two.rule = one.rule AND two.user_id = one.user_id AND two.place = one.place + 1
WHERE two.ts < one.ts + INTERVAL 2 SECONDS
