SELECT * FROM bank_customers ANTI JOIN bank_accounts USING (customer_id)
