SELECT customer_id, nullif(customer_name, '') AS customer_name, age,
       (interest_rate - if(age > 60, 1, 0))::DECIMAL(24,8) AS interest_rate,
       CASE WHEN age > 60 THEN
           concat('1% discount applied for: ', customer_name, ' (Customer ID: ', customer_id, ')')
       END AS message
FROM bank_customers
WHERE coalesce(strlen(customer_name), 0) <= 50
