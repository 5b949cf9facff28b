SELECT ledger_id, pay_month, month_no, macro_group, CAST(sum(abs_amount) AS DECIMAL(18,2)) AS total FROM analysis GROUP BY ALL
