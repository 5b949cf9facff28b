SELECT m.ledger_id, m.pay_month, m.month_no, m.position, m.impact,
  CAST(sum(m.impact) OVER (PARTITION BY m.ledger_id ORDER BY m.position ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS cumulative,
  CAST(coalesce(p.opening_balance, 0) + sum(m.impact) OVER (PARTITION BY m.ledger_id ORDER BY m.position ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS balance
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY ledger_id ORDER BY month_no ASC NULLS LAST, pay_month) AS INTEGER) AS position
      FROM (SELECT ledger_id, pay_month, month_no, CAST(sum(impact) AS DECIMAL(18,2)) AS impact FROM impact GROUP BY ALL)) m
LEFT JOIN params p USING (ledger_id)
