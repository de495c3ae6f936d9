SELECT user_id,
       count(DISTINCT event_id) FILTER (event_type = 'increment') AS increments,
       count(DISTINCT event_id) FILTER (event_type = 'decrement') AS decrements,
       increments - decrements AS counter
FROM ui_events WHERE user_id IS NOT NULL GROUP BY user_id
