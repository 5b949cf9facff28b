SELECT *, CAST(row_number() OVER (PARTITION BY ledger_id ORDER BY amount DESC, txn_id, "offset") AS INTEGER) AS position
FROM expanded WHERE proj_month = 'Novembro'
