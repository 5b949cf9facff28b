SELECT * FROM params
