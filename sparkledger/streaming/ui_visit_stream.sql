WITH marked AS (
    SELECT *, (ts <= lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 30 MINUTE)
              IS NOT TRUE AS opens
    FROM (SELECT DISTINCT * FROM ui_events WHERE user_id IS NOT NULL)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM marked
)
SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_events,
       count(*) FILTER (event_type = 'convert') AS n_conversions
FROM numbered GROUP BY user_id, visit
