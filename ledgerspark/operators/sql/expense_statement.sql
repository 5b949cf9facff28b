SELECT ledger_id, pay_month, month_no,
  CAST(row_number() OVER (PARTITION BY ledger_id, month_no ORDER BY txn_date ASC NULLS LAST, txn_id) AS INTEGER) AS position,
  txn_id, txn_date, title, amount, category
FROM real_exp WHERE month_no IS NOT NULL
