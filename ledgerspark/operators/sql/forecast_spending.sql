, months AS (
  SELECT ledger_id, month_no, spend AS actual FROM totals
  UNION ALL
  SELECT ledger_id, max(month_no) + 1, NULL FROM totals GROUP BY ledger_id HAVING max(month_no) < 12)
SELECT m.ledger_id, c.pay_month, CAST(m.month_no AS INTEGER) AS month_no,
  CAST((e.spends[(len(e.spends) + 1) // 2] + e.spends[len(e.spends) // 2 + 1]) / 2.0 + 0.0000001 AS DECIMAL(18,2)) AS forecast, m.actual
FROM months m JOIN pay_months c USING (month_no),
  LATERAL (SELECT list(t.spend ORDER BY t.spend) AS spends FROM totals t WHERE t.ledger_id = m.ledger_id AND t.month_no < m.month_no) e
WHERE len(e.spends) >= 3
