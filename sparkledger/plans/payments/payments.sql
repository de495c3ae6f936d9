SELECT DISTINCT * FROM transfers WHERE amount > 0 AND from_account_id <> to_account_id
