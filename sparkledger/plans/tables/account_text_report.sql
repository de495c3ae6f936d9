SELECT concat(
    'Account ID ', account_id, ': ',
    coalesce(replace(replace(account_holder, chr(13), '\r'), chr(10), '\n'), 'unknown'),
    ', balance ', coalesce(regexp_replace(balance::VARCHAR, '\.?0*$', ''), 'unknown')) AS line
FROM bank_accounts
