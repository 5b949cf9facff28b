, earlier AS (
  SELECT *, lag(txn_id) OVER w AS repeat_of, CAST(txn_date - lag(txn_date) OVER w AS INTEGER) AS days_apart
  FROM L WHERE amount <> 0 AND txn_date IS NOT NULL AND payee <> 'N/A'
  WINDOW w AS (PARTITION BY ledger_id, amount, installment, lower(strip_accents(trim(payee, E' \t\n\r')))
               ORDER BY txn_date, txn_id))
SELECT ledger_id, txn_id, repeat_of, days_apart, txn_date, payee, amount FROM earlier WHERE days_apart <= 3
