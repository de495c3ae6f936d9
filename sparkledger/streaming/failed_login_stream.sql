-- uses: checked_requests
SELECT client_ip, time_bucket(INTERVAL 5 MINUTE, ts) - to_minutes(back) AS window_start,
       count(*) AS n_failures, max(ts) AS last_failure_at
FROM (SELECT *, unnest([0, 5]) AS back FROM checked_requests)
WHERE request_path = '/authenticate' AND outcome <> 'ok' AND client_ip IS NOT NULL
GROUP BY ALL HAVING count(*) >= 5
