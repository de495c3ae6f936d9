SELECT account_id, nullif(account_holder, '') AS account_holder,
       round(balance * 1.01, 8)::DECIMAL(24,8) AS balance,
       'Interest applied for Account ID: ' || account_id AS message
FROM bank_accounts
WHERE account_type = 'savings' AND coalesce(strlen(account_holder), 0) <= 50
