-- uses: json_objects
SELECT file_id, pos,
       try_cast(regexp_extract((item -> 'id')::VARCHAR, '^(-?\d+)(\.0)?$', 1) AS BIGINT) AS book_id,
       item ->> 'bname' AS bname, try_cast(concat(item -> 'price') AS DECIMAL(24,8)) AS price
FROM json_objects WHERE feed = 'books'
