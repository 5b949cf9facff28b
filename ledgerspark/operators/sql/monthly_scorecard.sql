SELECT f.ledger_id, f.pay_month, f.month_no, f.income, f.spend, f.free_cash, f.savings_rate, f.invested,
  g.target, f.invested >= g.target AS goal_met,
  CAST(coalesce(v.overrun_groups, 0) AS INTEGER) AS overrun_groups,
  CAST(coalesce(v.total_overrun, 0) AS DECIMAL(18,2)) AS total_overrun
FROM flow f JOIN goal g USING (ledger_id, month_no)
LEFT JOIN (SELECT ledger_id, month_no, count(*) FILTER (WHERE overrun > 0) AS overrun_groups, sum(overrun) AS total_overrun
           FROM variance GROUP BY ALL) v USING (ledger_id, month_no)
