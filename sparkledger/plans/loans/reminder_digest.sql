WITH due AS (
    SELECT customer_id, list(loan_id ORDER BY due_date, loan_id) AS loan_ids,
           min(due_date) AS first_due, coalesce(sum(emi), 0)::BIGINT AS emi_due,
           (SELECT coalesce(sum(balance), 0) FROM bank_accounts a
            WHERE a.customer_id = loans.customer_id) AS funds
    FROM loans
    WHERE due_date <= '2025-07-31 12:00:00' AND customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT *, greatest(emi_due - funds, 0) AS shortfall FROM due
