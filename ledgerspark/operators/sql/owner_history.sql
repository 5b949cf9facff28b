, yearly AS (
  SELECT h.household_id, s.ledger_year, count(*) AS ledgers,
    coalesce(sum(t.income), 0) AS income, coalesce(sum(t.spend), 0) AS spend, coalesce(sum(t.net_inv), 0) AS net_inv,
    sum(b.opening + b.growth - p.house_debt - p.land_debt) AS net_worth
  FROM ledger_households h JOIN ledger_settings s USING (ledger_id) JOIN params p USING (ledger_id)
  JOIN balance b USING (ledger_id)
  LEFT JOIN (SELECT ledger_id, sum(income) AS income, sum(spend) AS spend, sum(net_inv) AS net_inv
             FROM totals GROUP BY ledger_id) t USING (ledger_id)
  WHERE h.household_id IS NOT NULL GROUP BY ALL)
SELECT household_id, ledger_year, ledgers, CAST(income + greatest(net_inv, 0) AS DECIMAL(18,2)) AS total_income,
  CAST(spend AS DECIMAL(18,2)) AS spend,
  CASE WHEN income + greatest(net_inv, 0) > 0
       THEN 100.0 * CAST(income + greatest(net_inv, 0) - spend AS DOUBLE) / CAST(income + greatest(net_inv, 0) AS DOUBLE)
       ELSE 0.0 END AS savings_rate,
  CAST(net_worth AS DECIMAL(18,2)) AS net_worth
FROM yearly
