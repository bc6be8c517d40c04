-- uses: unique_laps, measured_weather
SELECT lap.season_id, lap.round_no, driver_number, lap_number, lap_time_ms, compound,
       lap_start_ms - time_ms AS reading_age_ms, air_temp, track_temp, rainfall
FROM unique_laps lap
ASOF LEFT JOIN measured_weather reading
    ON reading.season_id = lap.season_id AND reading.round_no = lap.round_no
   AND lap.lap_start_ms >= reading.time_ms
