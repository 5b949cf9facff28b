SELECT * FROM actuals
