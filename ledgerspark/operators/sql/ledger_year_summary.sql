SELECT ledger_id, months, deficit_months, income, spend, net_inv,
  CAST(greatest(-net_inv, 0) AS DECIMAL(18,2)) AS invested,
  CAST(income + greatest(net_inv, 0) AS DECIMAL(18,2)) AS total_income,
  CAST(income + greatest(net_inv, 0) - spend - greatest(-net_inv, 0) AS DECIMAL(18,2)) AS free_cash,
  CAST(income + greatest(net_inv, 0) - spend AS DECIMAL(18,2)) AS saved,
  CASE WHEN income + greatest(net_inv, 0) > 0
       THEN CAST(income + greatest(net_inv, 0) - spend AS DOUBLE) * 100.0 / CAST(income + greatest(net_inv, 0) AS DOUBLE)
       ELSE 0.0 END AS savings_rate
FROM (
  SELECT ledger_id, CAST(count(*) AS INTEGER) AS months,
    CAST(count(*) FILTER (WHERE free_cash < 0) AS INTEGER) AS deficit_months,
    CAST(sum(income) AS DECIMAL(18,2)) AS income, CAST(sum(spend) AS DECIMAL(18,2)) AS spend,
    CAST(sum(net_inv) AS DECIMAL(18,2)) AS net_inv
  FROM flow GROUP BY ledger_id
)
