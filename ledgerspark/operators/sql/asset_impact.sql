SELECT * FROM impact
