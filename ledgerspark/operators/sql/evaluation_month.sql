SELECT a.ledger_id,
  coalesce(arg_max(a.pay_month, a.month_no) FILTER (WHERE a.month_no < r.month_no), arg_min(a.pay_month, a.month_no)) AS pay_month,
  coalesce(max(a.month_no) FILTER (WHERE a.month_no < r.month_no), min(a.month_no)) AS month_no
FROM available a JOIN report_month r USING (ledger_id) GROUP BY a.ledger_id
