SELECT count(*) AS n_rows FROM bank_customers WHERE is_vip = 'Y'
