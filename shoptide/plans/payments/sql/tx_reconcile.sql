WITH timed AS (SELECT * FROM ({{payment_ledger}}) WHERE epoch_s IS NOT NULL)
SELECT CASE
           WHEN received.seq IS NULL THEN 'unmatched_pay'
           WHEN paid.seq IS NULL THEN 'unmatched_receipt'
           ELSE 'matched'
       END AS status,
       coalesce(paid.tx_id, received.tx_id) AS tx_id, paid.order_id, paid.event_type,
       paid.ts AS pay_ts, received.pay_channel, received.ts AS receipt_ts
FROM (FROM timed WHERE NOT is_receipt) AS paid
FULL JOIN (FROM timed WHERE is_receipt) AS received
  ON received.tx_id = paid.tx_id AND received.epoch_s BETWEEN paid.epoch_s - 5 AND paid.epoch_s + 5
