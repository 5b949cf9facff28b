, v AS (
  SELECT f.ledger_id, f.page_id, f.snapshot_at, f.response_no, f.last_edited_time, f.number_missing,
    f.date_text, f.pay_month, f.category, f.installment, m.month_no, g.category IS NOT NULL AS mapped,
    regexp_full_match(f.installment, '\s*[+-]?[0-9]+\s*/\s*[+-]?[0-9]+\s*') AS shaped,
    TRY_CAST(regexp_extract(f.installment, '^\s*([+-]?[0-9]+)\s*/\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER) AS k,
    TRY_CAST(regexp_extract(f.installment, '^\s*([+-]?[0-9]+)\s*/\s*([+-]?[0-9]+)\s*$', 2) AS INTEGER) AS n,
    CASE WHEN regexp_full_match(f.date_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         THEN try_strptime(f.date_text, '%d/%m/%Y') END AS d
  FROM flat f
  LEFT JOIN pay_months m ON m.pay_month = f.pay_month
  LEFT JOIN category_groups g ON g.category = f.category
)
SELECT DISTINCT ledger_id, page_id, snapshot_at, response_no, last_edited_time, issue, raw_value FROM (
  SELECT *, 'missing_amount' AS issue, CAST(NULL AS VARCHAR) AS raw_value FROM v WHERE number_missing
  UNION ALL SELECT *, 'bad_date', date_text FROM v WHERE d IS NULL
  UNION ALL SELECT *, 'unknown_month', pay_month FROM v WHERE month_no IS NULL
  UNION ALL SELECT *, 'unknown_category', category FROM v WHERE NOT mapped
  UNION ALL SELECT *, 'bad_installment', installment FROM v
    WHERE installment <> 'N/A' AND NOT (shaped AND k IS NOT NULL AND n IS NOT NULL)
  UNION ALL SELECT *, 'long_installment', installment FROM v
    WHERE shaped AND k IS NOT NULL AND n IS NOT NULL AND CAST(n AS BIGINT) - k + 1 > 1200
)
