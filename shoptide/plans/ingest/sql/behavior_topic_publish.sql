SELECT seq, 'hotitems' AS topic,
       user_id || ',' || item_id || ',' || category_id || ',' || behavior || ',' || epoch_s AS value
FROM user_behavior
WHERE value IS NOT NULL AND NOT regexp_matches(behavior, '[,\r\n]')
