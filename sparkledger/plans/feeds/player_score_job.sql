SELECT squad_id, pos, player.player_name, player.score,
       concat('Mr. ', player.player_name, ' ', player.score) AS line,
       if(player.score <= 70,
          count(*) FILTER (player.score <= 70) OVER (PARTITION BY squad_id ORDER BY pos),
          NULL)::INT AS low_pos
FROM (SELECT squad_id, generate_subscripts(players, 1)::INT AS pos, unnest(players) AS player
      FROM squads)
