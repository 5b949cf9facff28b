SELECT *, CAST(row_number() OVER (PARTITION BY ledger_id ORDER BY month_no ASC NULLS LAST, pay_month) AS INTEGER) AS position
FROM (SELECT ledger_id, pay_month, month_no, CAST(sum(amount) AS DECIMAL(18,2)) AS balance FROM L GROUP BY ALL)
