SELECT account_id, account_holder, balance FROM bank_accounts
