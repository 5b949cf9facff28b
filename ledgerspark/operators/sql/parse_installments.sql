SELECT * FROM parsed WHERE inst_no IS NOT NULL AND inst_total IS NOT NULL
