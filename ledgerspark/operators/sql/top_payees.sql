, tp AS (
  SELECT a.* FROM analysis a JOIN params p USING (ledger_id)
  WHERE a.payee <> 'N/A' AND NOT contains(lower(a.payee), 'cartão') AND NOT contains(lower(a.payee), 'cartao')
    AND NOT regexp_matches(a.payee, '(?i)' || p.own_name))
SELECT ledger_id, payee, rank, total FROM (
  SELECT ledger_id, payee, total,
    CAST(row_number() OVER (PARTITION BY ledger_id ORDER BY total DESC, payee) AS INTEGER) AS rank
  FROM (SELECT ledger_id, payee, CAST(sum(abs_amount) AS DECIMAL(18,2)) AS total FROM tp GROUP BY ALL))
WHERE rank <= 10
