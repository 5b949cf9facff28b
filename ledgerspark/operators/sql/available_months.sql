SELECT * FROM available
