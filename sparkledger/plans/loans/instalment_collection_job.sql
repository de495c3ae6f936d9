WITH owed AS (
    SELECT loan_id, customer_id, emi::DECIMAL(38, 8) AS amount,
           (sum(emi) OVER (PARTITION BY customer_id ORDER BY due_date, loan_id))::DECIMAL(38, 8) AS upto
    FROM loans
    WHERE emi > 0 AND due_date <= TIMESTAMP '2025-07-01 12:00:00'
), held AS (
    SELECT account_id, customer_id, balance,
           sum(balance) OVER (PARTITION BY customer_id ORDER BY account_id) AS upto
    FROM bank_accounts
    WHERE balance > 0
), payments AS (
    SELECT loan_id, account_id, customer_id,
           least(o.upto, h.upto) - greatest(o.upto - o.amount, h.upto - h.balance) AS amount,
           (h.upto - least(o.upto, h.upto)) AS balance_after
    FROM owed o JOIN held h USING (customer_id)
    UNION ALL
    SELECT loan_id, NULL, customer_id, least(amount, upto - coalesce(funds, 0)), NULL
    FROM owed
    LEFT JOIN (SELECT customer_id, sum(balance) AS funds FROM held GROUP BY ALL) USING (customer_id)
)
SELECT * REPLACE (balance_after::DECIMAL(24, 8) AS balance_after) FROM payments WHERE amount > 0
