-- uses: settled_accounts
WITH totals AS (
    SELECT customer_id,
           sum(round(closing_balance * if(account_type = 'savings', 1.01, 1), 8)) AS total
    FROM settled_accounts WHERE terms = 'standard' GROUP BY customer_id
)
SELECT customer_id, coalesce(total, 0) AS total_balance, if(total > 10000, 'Y', is_vip) AS is_vip,
       (interest_rate - if(age > 60, 1, 0))::DECIMAL(24,8) AS interest_rate,
       (SELECT count(*) FROM loans l
        WHERE l.customer_id = c.customer_id AND due_date <= '2025-07-31 12:00:00') AS n_reminders
FROM bank_customers c LEFT JOIN totals USING (customer_id)
