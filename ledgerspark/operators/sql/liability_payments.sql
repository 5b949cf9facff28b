SELECT ledger_id, txn_id, txn_date, bank, title, amount, category, pay_month, payee, description, installment, macro_group, month_no, liability, abs_amount FROM payments
