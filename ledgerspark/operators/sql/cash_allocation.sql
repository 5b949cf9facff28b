SELECT ledger_id, pay_month, month_no, segment, value,
  CASE WHEN total <> 0 THEN CAST(value AS DOUBLE) * 100.0 / total END AS share
FROM (
  SELECT ledger_id, pay_month, month_no,
    CAST(greatest(free_cash, 0) + invested + spend AS DOUBLE) AS total,
    unnest([{'segment': 'Sobra na Conta', 'value': CAST(greatest(free_cash, 0) AS DECIMAL(18,2))},
            {'segment': 'Investimentos', 'value': invested},
            {'segment': 'Custos', 'value': spend}], recursive := true)
  FROM flow)
