SELECT * REPLACE ((balance + CASE
    WHEN 1 NOT IN (SELECT account_id FROM bank_accounts WHERE balance >= 5000) THEN 0
    WHEN account_id = 1 THEN -5000
    WHEN account_id = 2 THEN 5000 ELSE 0 END)::DECIMAL(24,8) AS balance)
FROM bank_accounts
