-- The decoded bytes are split, in hexadecimal, into characters and broken starts of characters.
WITH decoded AS (
    SELECT DISTINCT request_id, ts, client_ip, request_path, auth_header LIKE 'Basic %' AS is_basic,
           rtrim(auth_header[7:], '=') AS digits,
           CASE WHEN regexp_full_match(auth_header,
               'Basic ([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}(==)?|[A-Za-z0-9+/]{3}=?)?')
           THEN array_to_string([
               coalesce(try(decode(unhex(bytes))), chr(65533))
               FOR bytes IN regexp_extract_all(
                   hex(from_base64(digits || repeat('=', (4 - length(digits) % 4) % 4))),
                   '(?:C[2-9A-F]|D.)[89AB].'
                   || '|(?:E0[AB].|ED[89].|E[1-9ABCEF][89AB].)(?:[89AB].)?'
                   || '|(?:F0[9AB].|F[1-3][89AB].|F48.)(?:[89AB].){0,2}|..')
           ], '') END AS text
    FROM api_requests
), presented AS (
    SELECT *, nullif(strpos(text, ':'), 0) AS colon, left(text, colon - 1) AS username FROM decoded
)
SELECT request_id, ts, client_ip, request_path, username, role_names, customer_id,
       CASE WHEN is_basic IS NOT TRUE THEN 'missing_header'
            WHEN colon IS NULL THEN 'invalid_format'
            WHEN sha256(substr(text, colon + 1)) = password_sha256 THEN 'ok'
            ELSE 'invalid_credentials' END AS outcome
FROM presented LEFT JOIN app_users USING (username)
