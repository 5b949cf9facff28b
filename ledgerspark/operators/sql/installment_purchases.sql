, entries AS (
  SELECT *, CAST(month_no - inst_no + 1 AS INTEGER) AS first_month_no,
    row_number() OVER (PARTITION BY ledger_id, title, payee, bank, inst_total, month_no - inst_no, inst_no
                       ORDER BY abs(amount) DESC, txn_id) AS copy_no
  FROM parsed
  WHERE amount < 0 AND month_no IS NOT NULL AND inst_no BETWEEN 1 AND inst_total
    AND NOT (inst_no <= 12 AND inst_total BETWEEN 1900 AND 2100)),
purchases AS (
  SELECT ledger_id, title, payee, bank, inst_total, first_month_no, CAST(copy_no AS INTEGER) AS copy_no,
    CAST(count(*) AS INTEGER) AS entered, max(inst_no) AS last_entered, list(inst_no) AS numbers,
    inst_total - max(inst_no) AS remaining, arg_max(abs(amount), inst_no) AS last_amount
  FROM entries GROUP BY ledger_id, title, payee, bank, inst_total, first_month_no, copy_no)
SELECT * EXCLUDE (numbers, remaining, last_amount),
  list_filter(range(list_min(numbers), last_entered), lambda k: NOT list_contains(numbers, k)) AS missing,
  remaining, CAST(remaining * last_amount AS DECIMAL(38,2)) AS still_owed
FROM purchases
