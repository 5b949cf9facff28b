SELECT date_text, CASE WHEN regexp_full_match(date_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
  THEN CAST(try_strptime(date_text, '%d/%m/%Y') AS DATE) END AS txn_date
FROM (SELECT DISTINCT date_text FROM flat)
