SELECT request_id, request_path[11:] AS account_number, account_id IS NOT NULL AS found,
       account_type, balance
FROM api_requests LEFT JOIN bank_accounts a ON a.account_number = request_path[11:]
WHERE regexp_full_match(request_path, '/accounts/[^/]+')
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY account_id) = 1
