SELECT a.* FROM analysis a JOIN params p USING (ledger_id)
WHERE a.payee <> 'N/A' AND NOT contains(lower(a.payee), 'cartão') AND NOT contains(lower(a.payee), 'cartao')
  AND NOT regexp_matches(a.payee, '(?i)' || p.own_name)
