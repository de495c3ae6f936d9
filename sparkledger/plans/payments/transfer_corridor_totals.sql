-- uses: payments
WITH homes AS (
    SELECT account_id, code
    FROM bank_accounts JOIN bank_customers USING (customer_id) JOIN countries ON code = country_code
)
SELECT ['pair', 'from', 'to', 'all'][1 + grouping(s.code, d.code)] AS grain,
       s.code AS from_country, d.code AS to_country, count(*) AS n_payments,
       sum(amount) AS total_amount, count(DISTINCT from_account_id) AS n_senders
FROM payments
LEFT JOIN homes s ON s.account_id = from_account_id
LEFT JOIN homes d ON d.account_id = to_account_id
GROUP BY CUBE (s.code, d.code)
HAVING count(*) > 0
