WITH marked AS (
    SELECT make_timestamp((floor(epoch_s / 3600)::BIGINT + 1) * 3600 * 1000000) AS window_end,
           pay_channel,
           EXISTS (
               FROM order_event AS paid
               WHERE paid.tx_id <> '' AND paid.tx_id = receipt.tx_id
                 AND abs(paid.epoch_s - receipt.epoch_s) <= 5
           ) AS is_matched
    FROM receipt
    WHERE epoch_s IS NOT NULL
)
SELECT window_end, pay_channel, count(*) AS receipt_count,
       count(*) FILTER (is_matched) AS matched_count, matched_count / receipt_count AS match_rate
FROM marked
GROUP BY window_end, pay_channel
