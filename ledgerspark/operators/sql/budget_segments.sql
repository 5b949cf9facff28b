SELECT ledger_id, pay_month, month_no, macro_group,
  unnest([{'segment': 'Gasto dentro da meta', 'value': CAST(least(actual, cap) AS DECIMAL(18,2))},
          {'segment': 'Folga (Disponível)', 'value': slack},
          {'segment': 'Estouro', 'value': overrun}], recursive := true)
FROM variance
