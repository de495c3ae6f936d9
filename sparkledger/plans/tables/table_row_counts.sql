SELECT 'bank_customers' AS table_name, count(*) AS n_rows, count(DISTINCT customer_id) AS n_keys
FROM bank_customers
UNION ALL SELECT 'bank_accounts', count(*), count(DISTINCT account_id) FROM bank_accounts
UNION ALL SELECT 'loans', count(*), count(DISTINCT loan_id) FROM loans
UNION ALL SELECT 'employees', count(*), count(DISTINCT emp_id) FROM employees
UNION ALL SELECT 'transfers', count(*), count(DISTINCT transfer_id) FROM transfers
UNION ALL SELECT 'customer_feed', count(*), count(DISTINCT change_id) FROM customer_feed
UNION ALL SELECT 'api_requests', count(*), count(DISTINCT request_id) FROM api_requests
UNION ALL SELECT 'ui_events', count(*), count(DISTINCT event_id) FROM ui_events
