SELECT b.ledger_id, CAST(b.opening + b.growth AS DECIMAL(18,2)) AS balance, p.house_debt, p.land_debt,
  CAST(b.opening + b.growth - p.house_debt - p.land_debt AS DECIMAL(18,2)) AS net_worth
FROM balance b JOIN params p USING (ledger_id)
