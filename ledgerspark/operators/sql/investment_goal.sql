SELECT ledger_id, pay_month, month_no, invested, target, diff, pct, least(pct / 100.0, 1.0) AS progress FROM goal
