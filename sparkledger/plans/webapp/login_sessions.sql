WITH events AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, event_id) AS turn
    FROM (SELECT DISTINCT * FROM ui_events WHERE user_id IS NOT NULL)
), switches AS (
    SELECT * FROM events WHERE event_type IN ('login', 'logout')
    QUALIFY event_type <> lag(event_type, 1, 'logout') OVER (PARTITION BY user_id ORDER BY turn)
), sessions AS (
    SELECT *, lead(ts) OVER turns AS ended_at, lead(turn) OVER turns AS last_turn
    FROM switches WINDOW turns AS (PARTITION BY user_id ORDER BY turn)
)
SELECT event_id AS login_event_id, user_id, ts AS started_at, ended_at,
       (SELECT count(*) FROM events e
        WHERE e.user_id = s.user_id AND e.turn > s.turn AND (e.turn > s.last_turn) IS NOT TRUE
          AND (e.event_type IN ('login', 'logout')) IS NOT TRUE) AS n_actions
FROM sessions s WHERE event_type = 'login'
