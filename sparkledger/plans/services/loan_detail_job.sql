SELECT request_id, request_path[8:] AS loan_number, loan_id IS NOT NULL AS found,
       loan_type, loan, emi, tenure
FROM api_requests LEFT JOIN loans l ON l.loan_number = request_path[8:]
WHERE regexp_full_match(request_path, '/loans/[^/]+')
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY loan_id) = 1
