WITH counts AS (
    SELECT tx_id, count(*) FILTER (NOT is_receipt) AS pay_count,
           count(*) FILTER (is_receipt) AS receipt_count,
           min(ts) FILTER (NOT is_receipt) AS first_pay_ts,
           min(ts) FILTER (is_receipt) AS first_receipt_ts
    FROM ({{payment_ledger}})
    WHERE tx_id <> ''
    GROUP BY tx_id
)
SELECT tx_id,
       CASE
           WHEN receipt_count = 0 THEN 'unmatched_pay'
           WHEN pay_count = 0 THEN 'unmatched_receipt'
           ELSE 'matched'
       END AS status,
       * EXCLUDE (tx_id)
FROM counts
