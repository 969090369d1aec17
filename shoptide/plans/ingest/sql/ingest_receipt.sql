SELECT seq, fields[1] AS tx_id, fields[2] AS pay_channel, make_timestamp(numbers[3] * 1000000) AS ts
FROM ({{decoded_lines}})
WHERE feed = 'receipt' AND outcome = 'accepted'
