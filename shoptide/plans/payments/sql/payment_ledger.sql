-- The order events that have a transaction id, and all receipts.
SELECT false AS is_receipt, *, make_timestamp(epoch_s * 1000000) AS ts
FROM order_event
WHERE tx_id <> ''
UNION ALL BY NAME
SELECT true AS is_receipt, *, make_timestamp(epoch_s * 1000000) AS ts
FROM receipt
