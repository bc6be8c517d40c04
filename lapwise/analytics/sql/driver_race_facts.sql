-- uses: unique_results, unique_laps, started_rounds, measured_weather
WITH cars AS (
    SELECT season_id, round_no, driver_number, count(*) AS laps, count(pit_in_ms) AS pit_stops,
           min(lap_time_ms) FILTER (lap_time_ms > 0) AS best_lap_ms,
           best_lap_ms - min(best_lap_ms) OVER (PARTITION BY season_id, round_no) AS best_lap_gap_ms,
           first(compound ORDER BY lap_number) FILTER (compound IS NOT NULL) AS start_compound
    FROM unique_laps
    GROUP BY season_id, round_no, driver_number
), conditions AS (
    SELECT season_id, round_no, avg(track_temp) AS track_temp, bool_or(rainfall) AS wet
    FROM (SELECT DISTINCT * FROM measured_weather)
    GROUP BY ALL
)
SELECT season_id, round_no, driver_number, event_name, driver_id, team_name, quali_position,
       grid_position, position_no, status, points, sprint_points, laps, pit_stops, best_lap_ms,
       best_lap_gap_ms, start_compound, track_temp, wet
FROM unique_results
JOIN started_rounds USING (season_id, round_no)
LEFT JOIN (SELECT season_id, round_no, driver_number, position_no AS quali_position
           FROM unique_results WHERE kind = 'Q') USING (season_id, round_no, driver_number)
LEFT JOIN (SELECT season_id, round_no, driver_number, points AS sprint_points
           FROM unique_results WHERE kind = 'S') USING (season_id, round_no, driver_number)
LEFT JOIN cars USING (season_id, round_no, driver_number)
LEFT JOIN conditions USING (season_id, round_no)
WHERE kind = 'R'
