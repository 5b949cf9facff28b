SELECT p.ledger_id, l.liability, CASE l.liability WHEN 'house' THEN p.house_debt ELSE p.land_debt END AS debt,
  CAST(coalesce(x.paid, 0) AS DECIMAL(18,2)) AS paid,
  CAST(CASE l.liability WHEN 'house' THEN p.house_debt ELSE p.land_debt END - coalesce(x.paid, 0) AS DECIMAL(18,2)) AS remaining
FROM (SELECT ledger_id, house_debt, land_debt, unnest(['house', 'land']) AS liability FROM params) p
JOIN (SELECT unnest(['house', 'land']) AS liability) l USING (liability)
LEFT JOIN (SELECT ledger_id, liability, sum(abs_amount) AS paid FROM payments GROUP BY ALL) x USING (ledger_id, liability)
