WITH held AS (
    SELECT customer_id, count(account_id) AS n_accounts, coalesce(sum(a.balance), 0) AS deposits
    FROM bank_customers LEFT JOIN bank_accounts a USING (customer_id) GROUP BY customer_id
)
SELECT customer_id, n_accounts, deposits, count(loan_id) AS n_loans,
       coalesce(sum(loan), 0)::BIGINT AS borrowed, coalesce(sum(emi), 0)::BIGINT AS monthly_emi,
       deposits - borrowed AS net_position, min(due_date) AS first_due
FROM held LEFT JOIN loans USING (customer_id)
GROUP BY customer_id, n_accounts, deposits
