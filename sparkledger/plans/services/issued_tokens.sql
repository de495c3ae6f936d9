-- uses: authenticate_job
SELECT request_id, username AS sub, issued_at AS iat, expires_at AS exp
FROM authenticate_job WHERE outcome = 'ok'
