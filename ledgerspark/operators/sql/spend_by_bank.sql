SELECT ledger_id, pay_month, month_no, bank, CAST(abs(sum(amount)) AS DECIMAL(18,2)) AS spend
FROM real_exp WHERE month_no IS NOT NULL GROUP BY ALL
