, charges AS (
  SELECT a.ledger_id, a.payee, a.month_no, sum(a.abs_amount) AS total
  FROM analysis a JOIN params p USING (ledger_id)
  WHERE a.month_no IS NOT NULL AND a.payee <> 'N/A'
    AND NOT contains(lower(a.payee), 'cartão') AND NOT contains(lower(a.payee), 'cartao')
    AND NOT regexp_matches(a.payee, '(?i)' || p.own_name)
  GROUP BY ALL)
SELECT c.ledger_id, c.payee, c.charged_months, m.ledger_months,
  CAST((c.totals[(c.charged_months + 1) // 2] + c.totals[c.charged_months // 2 + 1]) / 2.0 + 0.0000001 AS DECIMAL(18,2)) AS typical_amount
FROM (SELECT ledger_id, payee, CAST(count(*) AS INTEGER) AS charged_months, list(total ORDER BY total) AS totals
      FROM charges GROUP BY ALL) c
JOIN (SELECT ledger_id, CAST(count(*) AS INTEGER) AS ledger_months FROM available GROUP BY ALL) m USING (ledger_id)
WHERE c.charged_months >= 2 AND 2 * c.charged_months > m.ledger_months
