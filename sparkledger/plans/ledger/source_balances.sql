SELECT DISTINCT transfer_id, from_account_id, (account_id IS NOT NULL)::BIGINT AS n_matches,
       if(account_id IS NULL, 'not_found', 'found') AS status, balance
FROM transfers LEFT JOIN bank_accounts ON account_id = from_account_id
