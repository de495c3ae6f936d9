SELECT * FROM bank_customers SEMI JOIN loans USING (customer_id)
