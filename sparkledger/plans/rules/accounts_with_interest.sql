SELECT * REPLACE (
    round(balance * if(account_type = 'savings', 1.01, 1), 8)::DECIMAL(24,8) AS balance)
FROM bank_accounts
