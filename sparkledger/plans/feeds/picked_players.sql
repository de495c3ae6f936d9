-- uses: squad_merge_job
SELECT squad_id, pos, player_name FROM squad_merge_job WHERE pick = 'odd'
