-- uses: reminder_preview
SELECT loan_id, nullif(customer_name, '') AS customer_name, due_date, message
FROM reminder_preview
WHERE coalesce(strlen(customer_name), 0) <= 50
