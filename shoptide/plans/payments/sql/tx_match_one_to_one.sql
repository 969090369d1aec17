-- Walks each transaction row by row. A row waits for the next one unless it took a partner itself.
WITH RECURSIVE entries AS MATERIALIZED (
    SELECT tx_id, is_receipt, epoch_s, seq,
           row_number() OVER (PARTITION BY tx_id ORDER BY epoch_s, is_receipt, seq) AS place
    FROM ({{payment_ledger}})
    WHERE tx_id <> '' AND epoch_s IS NOT NULL
), walk AS (
    SELECT *, NULL::BIGINT AS took FROM entries WHERE place = 1
    UNION ALL
    SELECT entries.*,
           CASE WHEN walk.took IS NULL AND walk.is_receipt <> entries.is_receipt
                     AND entries.epoch_s - walk.epoch_s <= 5 THEN walk.seq END
    FROM walk JOIN entries ON entries.tx_id = walk.tx_id AND entries.place = walk.place + 1
)
SELECT CASE
           WHEN took IS NOT NULL THEN 'matched'
           WHEN is_receipt THEN 'unmatched_receipt'
           ELSE 'unmatched_pay'
       END AS status,
       tx_id,
       CASE WHEN is_receipt THEN took ELSE seq END AS pay_seq,
       CASE WHEN is_receipt THEN seq ELSE took END AS receipt_seq
FROM walk
QUALIFY lead(took) OVER (PARTITION BY tx_id ORDER BY place) IS NULL
