WITH saves AS (SELECT DISTINCT * FROM customer_feed WHERE change_type = 'save')
SELECT change_id, 'customer_id' AS column_name, 'null_key' AS violation, customer_id
FROM saves WHERE customer_id IS NULL
UNION ALL
SELECT change_id, 'customer_id', 'duplicate_key', customer_id
FROM saves QUALIFY count(customer_id) OVER (PARTITION BY customer_id) > 1
UNION ALL
SELECT change_id, 'customer_id', 'existing_key', customer_id
FROM saves SEMI JOIN bank_customers USING (customer_id)
UNION ALL
SELECT change_id, 'customer_name', 'too_long', customer_id
FROM saves WHERE strlen(customer_name) > 50
UNION ALL
SELECT change_id, 'is_vip', 'too_long', customer_id FROM saves WHERE strlen(is_vip) > 1
