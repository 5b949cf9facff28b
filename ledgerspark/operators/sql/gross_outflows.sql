SELECT *, CAST(abs(amount) AS DECIMAL(18,2)) AS abs_amount FROM L WHERE amount < 0 AND category <> 'Pagamento de cartão'
