SELECT * REPLACE ((interest_rate - if(age > 60, 1, 0))::DECIMAL(24,8) AS interest_rate)
FROM bank_customers
