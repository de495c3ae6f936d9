SELECT * FROM bank_accounts ORDER BY balance DESC NULLS LAST, account_id LIMIT 20
