SELECT season_id, round_no, driver_number, nullif(full_name, '') AS full_name,
       nullif(team_name, '') AS team_name, position_no || '.0' AS position_text,
       grid_position || '.0' AS grid_text, points::VARCHAR AS points_text,
       floor(time_ms / 86400000)::BIGINT || if(time_ms < 0, ' days +', ' days ')
           || replace(strftime(epoch_ms(time_ms), '%H:%M:%S.%f'), '.000000', '') AS time_text
FROM session_results
WHERE kind = 'R'
