SELECT ledger_id, 'group' AS level, macro_group, NULL AS category, CAST(sum(abs(amount)) AS DECIMAL(18,2)) AS total
FROM L WHERE amount < 0 AND category <> 'Pagamento de cartão' GROUP BY ledger_id, macro_group
UNION ALL
SELECT ledger_id, 'category', macro_group, category, CAST(sum(abs(amount)) AS DECIMAL(18,2))
FROM L WHERE amount < 0 AND category <> 'Pagamento de cartão' GROUP BY ledger_id, macro_group, category
