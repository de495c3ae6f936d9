-- uses: checked_requests
SELECT request_id, username, outcome FROM checked_requests
