-- uses: race_calendar, driver_directory
SELECT row_id, season_id, round_no, event_name, driver, stint_number AS stint, compound,
       lap_start AS stint_start_lap, lap_end AS stint_end_lap,
       lap_end::BIGINT - lap_start + 1 AS total_laps
FROM feed_stints
JOIN race_calendar USING (session_key)
LEFT JOIN driver_directory USING (session_key, driver_number)
