SELECT seq, numbers[1] AS user_id, numbers[2] AS item_id, numbers[3]::INTEGER AS category_id,
       fields[4] AS behavior, make_timestamp(numbers[5] * 1000000) AS ts
FROM ({{decoded_lines}})
WHERE feed = 'user_behavior' AND outcome = 'accepted'
