SELECT user_id,
       coalesce(last(event_type = 'login' ORDER BY ts, event_id)
                FILTER (event_type IN ('login', 'logout')), false) AS logged_in,
       max(ts) FILTER (event_type IN ('login', 'logout')) AS changed_at,
       if(logged_in, 'Welcome back', 'Please sign up.') AS greeting
FROM ui_events WHERE user_id IS NOT NULL GROUP BY user_id
