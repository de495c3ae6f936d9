WITH counted AS (
    SELECT *, sum(if(event_type = 'increment', 1, -1)) OVER (
        PARTITION BY user_id ORDER BY ts, event_id)::BIGINT AS counter
    FROM (SELECT DISTINCT * FROM ui_events)
    WHERE user_id IS NOT NULL AND event_type IN ('increment', 'decrement')
)
SELECT event_id, user_id, counter,
       greatest(0, max(counter) OVER (PARTITION BY user_id ORDER BY ts, event_id)) AS peak
FROM counted
