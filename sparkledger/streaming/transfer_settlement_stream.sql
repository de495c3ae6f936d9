-- uses: settled_accounts
SELECT account_id, closing_balance AS balance, n_accepted, n_rejected
FROM settled_accounts WHERE terms = 'on arrival'
