-- uses: settled_transfers
WITH sent AS (
    SELECT terms, from_account_id AS account_id, sum(amount) FILTER (accepted) AS debits,
           count(*) FILTER (accepted) AS n_accepted, count(*) FILTER (NOT accepted) AS n_rejected
    FROM settled_transfers GROUP BY ALL
), received AS (
    SELECT terms, to_account_id AS account_id, sum(amount) FILTER (accepted) AS credits
    FROM settled_transfers GROUP BY ALL
)
SELECT terms, account_id, customer_id, account_type, balance AS opening_balance,
       (balance - coalesce(debits, 0) + coalesce(credits, 0))::DECIMAL(24,8) AS closing_balance,
       coalesce(n_accepted, 0) AS n_accepted, coalesce(n_rejected, 0) AS n_rejected
FROM (SELECT *, unnest(['standard', 'strict', 'on arrival']) AS terms FROM bank_accounts)
LEFT JOIN sent USING (terms, account_id)
LEFT JOIN received USING (terms, account_id)
