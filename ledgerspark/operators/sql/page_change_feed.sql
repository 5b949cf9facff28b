SELECT ledger_id, page_id, last_edited_time, first_landed_at, version_no,
  CASE WHEN archived THEN 'delete' WHEN version_no = 1 THEN 'insert' ELSE 'update' END AS change
FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY ledger_id, page_id ORDER BY last_edited_time) AS INTEGER) AS version_no
  FROM (SELECT ledger_id, page_id, last_edited_time, min(snapshot_at) AS first_landed_at, bool_or(archived) AS archived
        FROM landed_pages GROUP BY ledger_id, page_id, last_edited_time)
)
