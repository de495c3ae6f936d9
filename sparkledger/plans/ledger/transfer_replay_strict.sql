-- uses: settled_accounts
SELECT account_id, opening_balance, closing_balance, n_accepted, n_rejected
FROM settled_accounts WHERE terms = 'strict'
