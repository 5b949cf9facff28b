, plain AS (
  SELECT min(category) AS category, lower(strip_accents(trim(category, E' \t\n\r '))) AS label
  FROM category_groups GROUP BY label),
usual AS (
  SELECT ledger_id, payee, arg_min(category, (-n, category)) AS category
  FROM (SELECT ledger_id, payee, category, count(*) AS n FROM L
        WHERE payee <> 'N/A' AND category IN (SELECT category FROM category_groups) GROUP BY ALL)
  GROUP BY ALL)
SELECT l.ledger_id, l.txn_id, l.category, l.payee, coalesce(p.category, u.category) AS suggested_category,
  g.macro_group AS suggested_group,
  CASE WHEN p.category IS NOT NULL THEN 'spelling' WHEN u.category IS NOT NULL THEN 'payee' END AS basis
FROM L l
LEFT JOIN plain p ON p.label = lower(strip_accents(trim(l.category, E' \t\n\r ')))
LEFT JOIN usual u ON u.ledger_id = l.ledger_id AND u.payee = l.payee
LEFT JOIN category_groups g ON g.category = coalesce(p.category, u.category)
WHERE l.category NOT IN (SELECT category FROM category_groups) AND NOT contains(lower(l.category), 'pagamento de cartão')
