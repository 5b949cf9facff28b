, eval_month AS (
  SELECT a.ledger_id,
    coalesce(max(a.month_no) FILTER (WHERE a.month_no < r.month_no), min(a.month_no)) AS month_no
  FROM available a JOIN report_month r USING (ledger_id) GROUP BY a.ledger_id
)
SELECT g.ledger_id, g.pay_month, g.month_no, g.invested, g.target, g.diff, g.pct, least(g.pct / 100.0, 1.0) AS progress
FROM goal g JOIN eval_month e USING (ledger_id, month_no)
