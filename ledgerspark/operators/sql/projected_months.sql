SELECT ledger_id, proj_month, proj_month_no, CAST(min("offset") AS INTEGER) AS first_offset,
  CAST(row_number() OVER (PARTITION BY ledger_id ORDER BY min("offset")) AS INTEGER) AS position
FROM expanded GROUP BY ledger_id, proj_month, proj_month_no
