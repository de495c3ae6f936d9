WITH arrays AS (
    SELECT feed, file_id, if(json_valid(file_text), file_text, '[]') -> '$[*]' AS items
    FROM landed_files
)
SELECT feed, file_id, generate_subscripts(items, 1)::INT AS pos, unnest(items) AS item
FROM arrays WHERE list_bool_and([x::VARCHAR LIKE '{%' IS TRUE FOR x IN items])
