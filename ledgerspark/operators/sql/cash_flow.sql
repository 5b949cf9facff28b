SELECT * FROM flow
