-- Works out the burst that each failure would open, then follows each user's chain of bursts.
WITH RECURSIVE attempts AS ({{numbered_attempts}}), reach AS (
    SELECT *, max(by_time) OVER span AS last_place, max(ts) OVER span AS last_ts,
           min(by_time) FILTER (NOT failed) OVER onward AS next_other,
           min(by_time) FILTER (failed) OVER onward AS next_failure
    FROM attempts
    WINDOW span AS (PARTITION BY user_id ORDER BY epoch_s
                    RANGE BETWEEN CURRENT ROW AND 2 FOLLOWING),
           onward AS (PARTITION BY user_id ORDER BY by_time DESC)
), successors AS MATERIALIZED (
    SELECT opener.user_id, opener.by_time, following_row.next_failure
    FROM reach AS opener
    JOIN reach AS following_row
      ON following_row.user_id = opener.user_id
     AND following_row.by_time = least(opener.last_place, opener.next_other) + 1
    WHERE opener.failed
), openers(user_id, by_time) AS (
    SELECT user_id, next_failure FROM reach WHERE by_time = 1
    UNION ALL
    SELECT user_id, next_failure FROM openers JOIN successors USING (user_id, by_time)
)
SELECT 'burst' AS rule, seq AS first_seq, user_id, ts AS first_fail_ts, last_ts AS last_fail_ts,
       last_place - by_time + 1 AS fail_count
FROM openers JOIN reach USING (user_id, by_time)
WHERE (next_other IS NULL OR next_other > last_place) AND fail_count >= 2
