, old_pages AS (
  SELECT * FROM flat WHERE snapshot_at <= TIMESTAMPTZ '2026-11-15 23:59:59.999999+00:00'
  QUALIFY row_number() OVER (PARTITION BY ledger_id, page_id
                             ORDER BY last_edited_time DESC, snapshot_at DESC, response_no DESC) = 1),
old_rows AS (
  SELECT o.ledger_id, m.pay_month, m.month_no, -o.stored_amount AS amount, coalesce(g.macro_group, 'Outros') AS macro_group,
    contains(lower(o.category), 'pagamento de cartão') AS card
  FROM old_pages o JOIN pay_months m USING (pay_month) LEFT JOIN category_groups g USING (category) WHERE NOT o.archived),
old AS (
  SELECT ledger_id, pay_month, month_no,
    coalesce(sum(amount) FILTER (WHERE amount > 0 AND macro_group <> 'Investimentos' AND NOT card), 0) AS income,
    coalesce(sum(-amount) FILTER (WHERE amount < 0 AND macro_group <> 'Investimentos' AND NOT card), 0) AS spend,
    coalesce(sum(amount) FILTER (WHERE macro_group = 'Investimentos'), 0) AS net_inv
  FROM old_rows GROUP BY ALL)
SELECT o.ledger_id, o.pay_month, o.month_no,
  CAST(o.income AS DECIMAL(18,2)) AS income_reported, CAST(coalesce(t.income, 0) AS DECIMAL(18,2)) AS income_current,
  CAST(o.spend AS DECIMAL(18,2)) AS spend_reported, CAST(coalesce(t.spend, 0) AS DECIMAL(18,2)) AS spend_current,
  CAST(o.net_inv AS DECIMAL(18,2)) AS net_inv_reported, CAST(coalesce(t.net_inv, 0) AS DECIMAL(18,2)) AS net_inv_current
FROM old o LEFT JOIN totals t USING (ledger_id, month_no)
WHERE (o.income, o.spend, o.net_inv) IS DISTINCT FROM (coalesce(t.income, 0), coalesce(t.spend, 0), coalesce(t.net_inv, 0))
