SELECT DISTINCT *, lap_start_ms + lap_time_ms AS end_ms FROM session_laps
