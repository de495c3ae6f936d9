SELECT squad_id, pos, (pos > coalesce(len(first_list), 0))::INT AS source_index, player_name,
       CASE WHEN pos IN (1, 3, 5) THEN 'odd' WHEN pos IN (2, 4, 6) THEN 'even' END AS pick,
       ['First', 'Second', 'Third', 'Fourth', 'Fifth', 'Sixth'][pos]
           || concat(': ', player_name) AS line
FROM (SELECT *, generate_subscripts(list_concat(first_list, second_list), 1)::INT AS pos,
             unnest(list_concat(first_list, second_list)) AS player_name
      FROM squads)
