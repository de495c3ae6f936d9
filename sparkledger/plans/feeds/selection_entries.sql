SELECT squad_id, generate_subscripts(first_list, 1)::INT AS pos, unnest(first_list) AS player_name,
       0 AS source_index
FROM squads
UNION ALL
SELECT squad_id, generate_subscripts(second_list, 1)::INT, unnest(second_list), 1 FROM squads
