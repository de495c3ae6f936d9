-- The feed's valid changes, and the stored rows as changes from before all time.
SELECT DISTINCT * FROM customer_feed
WHERE customer_id IS NOT NULL AND change_type IN ('save', 'delete')
UNION ALL BY NAME
SELECT *, 'stored' AS change_type FROM bank_customers
