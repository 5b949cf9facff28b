SELECT ledger_id, opening, growth, CAST(opening + growth AS DECIMAL(18,2)) AS balance FROM balance
