SELECT seq, numbers[1] AS user_id, numbers[2] AS ad_id, fields[3] AS province, fields[4] AS city,
       make_timestamp(numbers[5] * 1000000) AS ts
FROM ({{decoded_lines}})
WHERE feed = 'ad_click' AND outcome = 'accepted'
