SELECT * FROM L WHERE amount > 0 AND category <> 'Pagamento de cartão'
