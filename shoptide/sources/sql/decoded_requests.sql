-- The web server lines that have a real time and a url.
WITH split AS (
    SELECT seq, [regexp_replace(part, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
                 FOR part IN string_split(line, ' ')] AS fields
    FROM access_log
), timed AS (
    SELECT *, try_strptime(fields[4], '%d/%m/%Y:%H:%M:%S') AS ts
    FROM split
    WHERE regexp_full_match(fields[4], '\d\d/\d\d/\d{4}:\d\d:\d\d:\d\d')
)
SELECT seq, fields[1] AS ip, fields[2] AS user_id, ts, fields[6] AS method, fields[7] AS url,
       epoch(ts)::BIGINT AS epoch_s
FROM timed
WHERE year(ts) > 0 AND fields[7] <> ''
