SELECT * FROM bank_customers WHERE age > 60
