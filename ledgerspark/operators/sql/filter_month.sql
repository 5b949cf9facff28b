SELECT * FROM L
