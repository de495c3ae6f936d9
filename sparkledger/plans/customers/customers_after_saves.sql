WITH saves AS (
    SELECT * EXCLUDE (change_id, changed_at, received_at, change_type)
    FROM customer_feed WHERE change_type = 'save' AND customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT *, 'kept' AS origin FROM bank_customers ANTI JOIN saves USING (customer_id)
UNION ALL
SELECT *, 'replaced' FROM saves SEMI JOIN bank_customers USING (customer_id)
UNION ALL
SELECT *, 'inserted' FROM saves ANTI JOIN bank_customers USING (customer_id)
