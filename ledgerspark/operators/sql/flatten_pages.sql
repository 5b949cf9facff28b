SELECT ledger_id, page_id, snapshot_at, last_edited_time, archived, date_text, bank, title, stored_amount, category, pay_month, payee, description, installment FROM flat
