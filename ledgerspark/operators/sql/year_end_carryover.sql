, members AS (
  SELECT h.household_id, s.ledger_year, p.*, b.growth,
    coalesce((SELECT sum(abs_amount) FROM payments WHERE ledger_id = p.ledger_id AND liability = 'house'), 0) AS house_paid,
    coalesce((SELECT sum(abs_amount) FROM payments WHERE ledger_id = p.ledger_id AND liability = 'land'), 0) AS land_paid
  FROM ledger_households h JOIN ledger_settings s USING (ledger_id) JOIN params p USING (ledger_id) JOIN balance b USING (ledger_id)
  WHERE h.household_id IS NOT NULL),
years AS (
  SELECT household_id, ledger_year, sum(opening_balance) AS opening, sum(opening_balance + growth) AS balance,
    sum(house_debt) AS house, sum(land_debt) AS land,
    greatest(sum(house_debt - house_paid), 0) AS house_left, greatest(sum(land_debt - land_paid), 0) AS land_left
  FROM members GROUP BY ALL),
items AS (
  SELECT y.household_id, y.ledger_year, unnest(['balance', 'house', 'land']) AS item,
    unnest([y.balance, y.house_left, y.land_left]) AS carried, unnest([n.opening, n.house, n.land]) AS configured
  FROM years y LEFT JOIN years n ON n.household_id = y.household_id AND n.ledger_year = y.ledger_year + 1
  WHERE y.ledger_year < 2026)
SELECT household_id, ledger_year, item, CAST(carried AS DECIMAL(18,2)) AS carried,
  CAST(configured AS DECIMAL(18,2)) AS configured, CAST(configured - carried AS DECIMAL(18,2)) AS gap
FROM items
