SELECT * FROM bank_customers
UNION ALL
SELECT customer_id, nullif(customer_name, ''), age, interest_rate, balance, 'N',
       nullif(country_code, '')
FROM (SELECT DISTINCT * FROM customer_feed WHERE change_type = 'save')
ANTI JOIN bank_customers USING (customer_id)
QUALIFY count(customer_id) OVER (PARTITION BY customer_id) = 1
    AND coalesce(strlen(customer_name), 0) <= 50
