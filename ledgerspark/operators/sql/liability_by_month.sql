SELECT ledger_id, pay_month, month_no, liability, paid,
  CAST(row_number() OVER (PARTITION BY ledger_id, liability ORDER BY month_no ASC NULLS LAST, pay_month) AS INTEGER) AS position
FROM (SELECT ledger_id, liability, pay_month, month_no, CAST(sum(abs_amount) AS DECIMAL(18,2)) AS paid FROM payments GROUP BY ALL)
