SELECT ledger_id, page_id, snapshot_at, last_edited_time, stored_amount, CAST(-stored_amount AS DECIMAL(18,2)) AS amount FROM flat
