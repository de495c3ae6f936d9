-- uses: json_objects
SELECT file_id, pos, item ->> 'name' AS student_name, item ->> 'school' AS school,
       try_cast(regexp_extract((item -> 'total')::VARCHAR, '^(-?\d+)(\.0)?$', 1) AS INT) AS total,
       try_cast(regexp_extract((item -> 'goal')::VARCHAR, '^(-?\d+)(\.0)?$', 1) AS INT) AS goal,
       (sign(total) * sign(goal) * 0.01 * (
           (200 * abs(total::BIGINT) + abs(goal::BIGINT)) // nullif(2 * abs(goal::BIGINT), 0)
       ))::DECIMAL(12,2) AS score,
       score || '%' AS score_text
FROM json_objects WHERE feed = 'students'
