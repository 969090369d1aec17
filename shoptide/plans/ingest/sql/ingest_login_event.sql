SELECT seq, numbers[1] AS user_id, fields[2] AS ip, fields[3] AS event_type,
       make_timestamp(numbers[4] * 1000000) AS ts
FROM ({{decoded_lines}})
WHERE feed = 'login_event' AND outcome = 'accepted'
