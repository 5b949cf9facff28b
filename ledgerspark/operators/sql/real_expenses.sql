SELECT * FROM real_exp
