WITH touches AS (
    SELECT unnest([from_account_id, to_account_id]) AS account_id, requested_at
    FROM transfers WHERE requested_at <= '2025-07-01 12:00:00'
)
SELECT account_id, customer_id, balance, max(requested_at) AS last_activity
FROM bank_accounts LEFT JOIN touches USING (account_id)
GROUP BY ALL
HAVING last_activity IS NULL OR last_activity < '2025-05-02 12:00:00'
