WITH timed AS (SELECT * FROM ({{payment_ledger}}) WHERE epoch_s IS NOT NULL)
SELECT CASE WHEN own.is_receipt THEN 'unmatched_receipt' ELSE 'unmatched_pay' END AS status,
       own.seq, own.tx_id, own.ts, min(abs(other.epoch_s - own.epoch_s)) AS nearest_gap_s
FROM timed AS own
LEFT JOIN timed AS other ON other.tx_id = own.tx_id AND other.is_receipt = (NOT own.is_receipt)
GROUP BY ALL
HAVING nearest_gap_s IS NULL OR nearest_gap_s > 5
