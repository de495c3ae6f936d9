SELECT * REPLACE ((interest_rate - matched::INT)::DECIMAL(24,8) AS interest_rate)
FROM (
    SELECT *, EXISTS (SELECT 1 FROM bank_accounts a
                      WHERE a.customer_id = c.customer_id AND a.balance > 10000) AS matched
    FROM bank_customers c
)
