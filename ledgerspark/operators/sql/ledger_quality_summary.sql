SELECT lr.ledger_id, lr.landed_rows,
  coalesce(q.rows, 0) AS rows, coalesce(q.no_date, 0) AS no_date, coalesce(q.unknown_month, 0) AS unknown_month,
  coalesce(q.unmapped_category, 0) AS unmapped_category, coalesce(q.zero_amount, 0) AS zero_amount,
  coalesce(q.bad_installment, 0) AS bad_installment
FROM (SELECT ledger_id, count(*) AS landed_rows FROM landed_pages GROUP BY ALL) lr
LEFT JOIN (
  SELECT ledger_id, count(*) AS rows, count(*) FILTER (WHERE txn_date IS NULL) AS no_date,
    count(*) FILTER (WHERE month_no IS NULL) AS unknown_month,
    count(*) FILTER (WHERE category NOT IN (SELECT category FROM category_groups)) AS unmapped_category,
    count(*) FILTER (WHERE amount = 0) AS zero_amount,
    count(*) FILTER (WHERE installment <> 'N/A' AND NOT coalesce(
      regexp_full_match(installment, '\s*[+-]?[0-9]+\s*/\s*[+-]?[0-9]+\s*')
      AND TRY_CAST(regexp_extract(installment, '^\s*([+-]?[0-9]+)\s*/\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) IS NOT NULL
      AND TRY_CAST(regexp_extract(installment, '^\s*([+-]?[0-9]+)\s*/\s*([+-]?[0-9]+)\s*$', 2) AS INTEGER) IS NOT NULL, false)) AS bad_installment
  FROM L GROUP BY ALL) q USING (ledger_id)
