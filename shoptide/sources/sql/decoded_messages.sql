-- The JSON messages that can be valued and dated, each once.
WITH objects AS (
    SELECT DISTINCT seq, CASE WHEN json_valid(payload) THEN payload END AS doc
    FROM sub_order_message
), extracted AS (
    SELECT seq,
           [CASE WHEN regexp_full_match(token::VARCHAR, '-?[0-9]+')
                 THEN TRY_CAST(token::VARCHAR AS BIGINT) END
            FOR token IN json_extract(doc, [
                '$.userId', '$.orderId', '$.subOrderId', '$.siteId', '$.cityId', '$.warehouseId',
                '$.merchandiseId', '$.price', '$.quantity', '$.orderStatus', '$.isNewOrder',
                '$.timestamp'])] AS numbers,
           [CASE WHEN json_type(token) = 'VARCHAR' THEN json_extract_string(token, '$') END
            FOR token IN json_extract(doc, ['$.siteName', '$.cityName'])] AS texts
    FROM objects
), named AS (
    SELECT seq, numbers[1] AS user_id, numbers[2] AS order_id, numbers[3] AS sub_order_id,
           numbers[4] AS site_id, texts[1] AS site_name, numbers[5] AS city_id,
           texts[2] AS city_name, numbers[6] AS warehouse_id, numbers[7] AS merchandise_id,
           numbers[8] AS price, numbers[9] AS quantity,
           TRY_CAST(numbers[10] AS INTEGER) AS order_status,
           TRY_CAST(numbers[11] AS INTEGER) AS is_new_order, numbers[12] AS epoch_ms
    FROM extracted
)
SELECT *
FROM named
WHERE order_id IS NOT NULL AND site_id IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL
  AND epoch_ms BETWEEN 0 AND 253402300799999
