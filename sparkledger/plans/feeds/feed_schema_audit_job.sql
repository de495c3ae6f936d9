-- uses: json_objects
WITH RECURSIVE records AS (
    SELECT *, count(*) OVER (PARTITION BY feed) AS feed_records
    FROM json_objects WHERE feed IN ('posts', 'students', 'cohorts', 'offices', 'books')
), found(file_id, pos, field_path, item) AS (
    SELECT file_id, pos, NULL::VARCHAR, item FROM records
    UNION ALL
    SELECT file_id, pos,
           if(json_type(item) = 'ARRAY', field_path || '[]', concat_ws('.', field_path, child.key)),
           child.value
    FROM found, json_each(item) child
    WHERE json_type(item) IN ('OBJECT', 'ARRAY')
)
SELECT feed, field_path,
       CASE coalesce(json_type(found.item), 'NULL')
           WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
           WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number'
       END AS value_kind,
       count(*) AS n_values, count(DISTINCT (file_id, pos)) AS n_records,
       count(DISTINCT file_id) AS n_files, n_records / min(feed_records) AS record_share,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM found JOIN records USING (file_id, pos) JOIN landed_files USING (file_id, feed)
WHERE field_path IS NOT NULL
GROUP BY feed, field_path, value_kind
