SELECT f.pay_month, m.month_no FROM (SELECT DISTINCT pay_month FROM flat) f LEFT JOIN pay_months m USING (pay_month)
