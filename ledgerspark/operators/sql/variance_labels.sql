SELECT ledger_id, pay_month, month_no, 'Investimentos' AS subject,
  CASE WHEN diff < 0 THEN '-R$ ' || translate(format('{:,.2f}', abs(diff)), ',.', '.,') || ' (Abaixo da meta)'
       ELSE 'R$ ' || translate(format('{:,.2f}', abs(diff)), ',.', '.,') || ' (Acima da meta)' END AS label
FROM goal
UNION ALL
SELECT ledger_id, pay_month, month_no, macro_group,
  CASE WHEN within THEN 'R$ ' || translate(format('{:,.2f}', abs(slack)), ',.', '.,') || ' (Sobra)'
       ELSE '-R$ ' || translate(format('{:,.2f}', abs(overrun)), ',.', '.,') || ' (Estouro)' END
FROM variance
