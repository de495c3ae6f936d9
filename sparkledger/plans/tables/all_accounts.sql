SELECT * FROM bank_accounts
