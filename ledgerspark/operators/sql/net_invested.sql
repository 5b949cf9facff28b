SELECT ledger_id, pay_month, month_no, CAST(-net_inv AS DECIMAL(18,2)) AS net_invested FROM totals
