SELECT ledger_id, 'group' AS level, macro_group, NULL AS category, NULL AS title, CAST(sum(abs_amount) AS DECIMAL(18,2)) AS total
FROM analysis WHERE macro_group = 'Despesas essenciais' GROUP BY ledger_id, macro_group
UNION ALL
SELECT ledger_id, 'category', macro_group, category, NULL, CAST(sum(abs_amount) AS DECIMAL(18,2))
FROM analysis WHERE macro_group = 'Despesas essenciais' GROUP BY ledger_id, macro_group, category
UNION ALL
SELECT ledger_id, 'title', macro_group, category, title, CAST(sum(abs_amount) AS DECIMAL(18,2))
FROM analysis WHERE macro_group = 'Despesas essenciais' GROUP BY ledger_id, macro_group, category, title
