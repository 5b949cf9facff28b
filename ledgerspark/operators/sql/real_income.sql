SELECT * FROM real_inc
