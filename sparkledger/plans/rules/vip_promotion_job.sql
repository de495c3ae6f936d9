SELECT customer_id, nullif(customer_name, '') AS customer_name, balance,
       if(balance > 10000, 'Y', nullif(is_vip, '')) AS is_vip,
       CASE WHEN balance > 10000 THEN
           concat('Promoted to VIP: ', customer_name, ' (Customer ID: ', customer_id, ')')
       END AS message
FROM bank_customers
WHERE coalesce(strlen(customer_name), 0) <= 50 AND coalesce(strlen(is_vip), 0) <= 1
