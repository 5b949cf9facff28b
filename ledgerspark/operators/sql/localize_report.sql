SELECT ledger_id, pay_month, month_no,
  CASE WHEN income < 0 THEN '-' ELSE '' END || translate(format('{:,.2f}', abs(income)), ',.', '.,') AS income_text,
  CASE WHEN spend < 0 THEN '-' ELSE '' END || translate(format('{:,.2f}', abs(spend)), ',.', '.,') AS spend_text,
  CASE WHEN free_cash < 0 THEN '-' ELSE '' END || translate(format('{:,.2f}', abs(free_cash)), ',.', '.,') AS free_cash_text,
  CASE WHEN invested < 0 THEN '-' ELSE '' END || translate(format('{:,.2f}', abs(invested)), ',.', '.,') AS invested_text,
  format('{:.1f}', savings_rate) || '%' AS rate_text
FROM flow
