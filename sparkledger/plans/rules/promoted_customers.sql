SELECT * REPLACE (if(balance > 10000, 'Y', is_vip) AS is_vip) FROM bank_customers
