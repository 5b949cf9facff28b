SELECT * FROM report_month
