-- uses: json_objects
SELECT file_id, pos, item ->> 'name' AS office_name, item ->> 'address' AS address,
       try_cast(concat(item -> 'rent') AS DECIMAL(24,8)) AS rent,
       CASE WHEN rent <= 60000 THEN 'textRed' WHEN rent > 60000 THEN 'textGreen' END AS band
FROM json_objects WHERE feed = 'offices'
