SELECT f.* FROM flow f JOIN report_month r USING (ledger_id, month_no)
