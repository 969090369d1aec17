SELECT * EXCLUDE (status)
FROM ({{tx_reconcile}})
WHERE status = 'matched'
