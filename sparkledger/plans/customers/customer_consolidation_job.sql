-- uses: similar_customers
WITH RECURSIVE links AS (
    SELECT unnest([low_customer_id, high_customer_id]) AS here,
           unnest([high_customer_id, low_customer_id]) AS there
    FROM similar_customers
), reachable(customer_id, reached) AS (
    SELECT customer_id, customer_id FROM bank_customers
    UNION
    SELECT customer_id, there FROM reachable JOIN links ON here = reached
), persons AS (
    SELECT customer_id, min(reached) AS person FROM reachable GROUP BY customer_id
), members AS (
    SELECT *,
           (SELECT count(*) FROM bank_accounts WHERE customer_id = c.customer_id) AS accounts,
           (SELECT count(*) FROM loans WHERE customer_id = c.customer_id) AS debts,
           (SELECT count(*) FROM app_users WHERE customer_id = c.customer_id) AS users
    FROM bank_customers c JOIN persons USING (customer_id)
)
SELECT s.customer_id, s.customer_name, s.age,
       first(m.interest_rate ORDER BY m.interest_rate IS NULL, m.customer_id) AS interest_rate,
       sum(m.balance) AS balance, if(bool_or(m.is_vip = 'Y'), 'Y', s.is_vip) AS is_vip,
       s.country_code, count(*) AS n_records, sum(accounts)::BIGINT AS n_accounts,
       sum(debts)::BIGINT AS n_loans, sum(users)::BIGINT AS n_users
FROM members m JOIN bank_customers s ON s.customer_id = m.person
GROUP BY s.customer_id, s.customer_name, s.age, s.is_vip, s.country_code
