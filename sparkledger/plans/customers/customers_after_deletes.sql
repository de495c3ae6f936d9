SELECT * FROM bank_customers
ANTI JOIN (SELECT * FROM customer_feed WHERE change_type = 'delete') USING (customer_id)
