SELECT ledger_id, macro_group, CAST(row_number() OVER (PARTITION BY ledger_id ORDER BY macro_group) AS INTEGER) AS position
FROM (SELECT DISTINCT ledger_id, macro_group FROM analysis)
