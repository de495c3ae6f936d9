WITH files AS (
    SELECT file_id, regexp_split_to_array(file_text, '\r?\n') AS lines
    FROM landed_files WHERE feed = 'customer_rows'
), lines AS (
    SELECT file_id, generate_subscripts(lines, 1)::INT AS line_no,
           unnest(lines) || if(lines[1] LIKE '%is_vip', '', ',N') AS line
    FROM files WHERE regexp_full_match(lines[1], 'customer_id,customer_name,balance(,is_vip)?')
), fields AS (
    SELECT file_id, line_no, '("(?:[^"]|"")*"|[^",]*)' AS field,
           [nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
            FOR f IN regexp_extract_all(line || ',', field || ',', 1)] AS v
    FROM lines
    WHERE line_no > 1 AND regexp_full_match(line, concat_ws(',', field, field, field, field))
)
SELECT try_cast(v[1] AS BIGINT) AS customer_id, v[2] AS customer_name,
       try_cast(v[3] AS DECIMAL(24,8)) AS balance, v[4] AS is_vip, file_id, line_no
FROM fields
WHERE regexp_full_match(v[1], '[0-9]{1,18}')
  AND regexp_full_match(coalesce(v[3], '0'), '-?[0-9]{1,16}(\.[0-9]{1,8})?')
  AND coalesce(strlen(v[2]), 0) <= 50 AND coalesce(strlen(v[4]), 0) <= 1
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY file_id, line_no) = 1
