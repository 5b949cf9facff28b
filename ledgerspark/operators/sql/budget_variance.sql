SELECT * FROM variance
