-- uses: checked_requests
SELECT request_id, request_path, if(outcome = 'ok', username, NULL) AS username,
       CASE WHEN outcome <> 'ok' THEN 'unauthenticated'
            WHEN request_path <> '/countries' OR list_contains(role_names, 'USER') THEN 'allowed'
            ELSE 'forbidden' END AS decision
FROM checked_requests
