-- uses: json_objects
SELECT file_id, pos, item ->> 'cohortCode' AS cohort_code, item ->> 'technology' AS technology,
       item ->> 'startDate' AS start_date, item ->> 'trainerName' AS trainer_name,
       item ->> 'coachName' AS coach_name, item ->> 'currentStatus' AS current_status,
       if(current_status = 'Ongoing', 'green', 'blue') AS color
FROM json_objects WHERE feed = 'cohorts'
