SELECT * FROM ({{failure_pairs}})
UNION ALL
SELECT * FROM ({{failure_bursts}})
