, eval_month AS (
  SELECT a.ledger_id,
    coalesce(arg_max(a.pay_month, a.month_no) FILTER (WHERE a.month_no < r.month_no), arg_min(a.pay_month, a.month_no)) AS pay_month,
    coalesce(max(a.month_no) FILTER (WHERE a.month_no < r.month_no), min(a.month_no)) AS month_no
  FROM available a JOIN report_month r USING (ledger_id) GROUP BY a.ledger_id
)
SELECT l.ledger_id, r.pay_month AS report_month, e.pay_month AS eval_month,
  f.income, f.spend, f.invested, f.free_cash, f.savings_rate, g.pct AS goal_pct,
  CAST(b.opening + b.growth AS DECIMAL(18,2)) AS balance,
  CAST(b.opening + b.growth - p.house_debt - p.land_debt AS DECIMAL(18,2)) AS net_worth
FROM (SELECT DISTINCT ledger_id FROM L) l
LEFT JOIN report_month r USING (ledger_id)
LEFT JOIN eval_month e USING (ledger_id)
LEFT JOIN flow f ON f.ledger_id = l.ledger_id AND f.month_no = r.month_no
LEFT JOIN goal g ON g.ledger_id = l.ledger_id AND g.month_no = e.month_no
LEFT JOIN balance b ON b.ledger_id = l.ledger_id
LEFT JOIN params p ON p.ledger_id = l.ledger_id
