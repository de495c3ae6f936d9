-- uses: json_objects
SELECT file_id, pos,
       try_cast(regexp_extract((item -> 'id')::VARCHAR, '^(-?\d+)(\.0)?$', 1) AS BIGINT) AS post_id,
       item ->> 'title' AS title, item ->> 'body' AS body
FROM json_objects WHERE feed = 'posts'
