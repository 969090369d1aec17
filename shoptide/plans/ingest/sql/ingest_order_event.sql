SELECT seq, numbers[1] AS order_id, fields[2] AS event_type, fields[3] AS tx_id,
       make_timestamp(numbers[4] * 1000000) AS ts
FROM ({{decoded_lines}})
WHERE feed = 'order_event' AND outcome = 'accepted'
