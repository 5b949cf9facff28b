SELECT ledger_id, 'category' AS level, category, NULL AS description, CAST(sum(amount) AS DECIMAL(18,2)) AS total
FROM L WHERE amount > 0 AND category <> 'Pagamento de cartão' GROUP BY ledger_id, category
UNION ALL
SELECT ledger_id, 'description', category, description, CAST(sum(amount) AS DECIMAL(18,2))
FROM L WHERE amount > 0 AND category <> 'Pagamento de cartão' GROUP BY ledger_id, category, description
