SELECT ledger_id, proj_month, proj_month_no, CAST(sum(amount) AS DECIMAL(18,2)) AS total,
  CAST(row_number() OVER (PARTITION BY ledger_id ORDER BY proj_month_no) AS INTEGER) AS position
FROM expanded GROUP BY ledger_id, proj_month, proj_month_no
