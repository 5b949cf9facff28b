SELECT * FROM expanded
