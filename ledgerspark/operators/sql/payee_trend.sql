SELECT ledger_id, payee, pay_month, month_no, total,
  CAST(row_number() OVER (PARTITION BY ledger_id, payee ORDER BY month_no ASC NULLS LAST, pay_month) AS INTEGER) AS position,
  CAST(sum(total) OVER (PARTITION BY ledger_id, payee ORDER BY month_no ASC NULLS LAST, pay_month
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS cumulative
FROM (
  SELECT a.ledger_id, a.payee, a.pay_month, a.month_no, CAST(sum(a.abs_amount) AS DECIMAL(18,2)) AS total
  FROM analysis a JOIN params p USING (ledger_id)
  WHERE a.payee <> 'N/A' AND NOT contains(lower(a.payee), 'cartão') AND NOT contains(lower(a.payee), 'cartao')
    AND NOT regexp_matches(a.payee, '(?i)' || p.own_name)
  GROUP BY ALL
)
