, sized AS (
  SELECT *, list(abs(amount)) OVER (PARTITION BY ledger_id, category, amount < 0) AS sizes FROM L WHERE amount <> 0),
typical AS (
  SELECT *, list_sort(sizes) AS s, len(sizes) AS n FROM sized)
SELECT ledger_id, txn_id, txn_date, title, category, amount,
  CAST((s[(n + 1) // 2] + s[n // 2 + 1]) / 2.0 AS DECIMAL(19,3)) AS typical_amount
FROM typical WHERE 2 * abs(amount) >= 50 * (s[(n + 1) // 2] + s[n // 2 + 1])
