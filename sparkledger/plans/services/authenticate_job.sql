-- uses: checked_requests
SELECT request_id, username, outcome,
       CASE outcome WHEN 'missing_header' THEN 'Missing or invalid Authorization header'
                    WHEN 'invalid_format' THEN 'Invalid Authorization format'
                    WHEN 'invalid_credentials' THEN 'Invalid credentials' END AS error_text,
       if(outcome = 'ok', ts, NULL) AS issued_at, issued_at + INTERVAL 1 HOUR AS expires_at
FROM checked_requests WHERE request_path = '/authenticate'
