-- Each comma-separated line with its trimmed fields, their integer values and its outcome.
-- In a layout, L is a 64-bit and I a 32-bit integer, S any text and T the time.
WITH layouts(feed, layout) AS (
    VALUES ('user_behavior', 'LLIST'), ('ad_click', 'LLSST'), ('login_event', 'LSST'),
           ('order_event', 'LSST'), ('receipt', 'SST')
), split AS (
    SELECT seq, feed, layout,
           [regexp_replace(part, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
            FOR part IN string_split(line, ',')] AS fields
    FROM feed_line LEFT JOIN layouts USING (feed)
), typed AS (
    SELECT *, [CASE WHEN regexp_full_match(field, '[+-]?[0-9]+') THEN TRY_CAST(field AS BIGINT) END
               FOR field IN fields] AS numbers
    FROM split
)
SELECT seq, feed, fields, numbers,
       CASE
           WHEN layout IS NULL THEN 'unknown_feed'
           WHEN coalesce(len(fields), 0) < len(layout) THEN 'too_few_fields'
           WHEN list_bool_or([(layout[i] = 'L' AND numbers[i] IS NULL)
                              OR (layout[i] = 'I' AND TRY_CAST(numbers[i] AS INTEGER) IS NULL)
                              FOR i IN range(1, len(layout))]) THEN 'bad_number'
           WHEN numbers[len(layout)] BETWEEN 0 AND 253402300799 THEN 'accepted'
           ELSE 'bad_time'
       END AS outcome
FROM typed
