SELECT date_trunc('hour', ts) AS window_start,
       CASE WHEN request_path IN ('/authenticate', '/countries', '/country', '/hello')
                THEN request_path
            WHEN regexp_full_match(request_path, '/(accounts|loans|countries)/[^/]+')
                THEN '/' || split_part(request_path, '/', 2) || '/*'
            ELSE 'other' END AS endpoint,
       count(*) AS n_requests, count(*) FILTER (coalesce(auth_header, '') = '') AS n_without_header
FROM (SELECT DISTINCT * FROM api_requests)
WHERE received_at <= ts + INTERVAL 2 HOUR
GROUP BY ALL
