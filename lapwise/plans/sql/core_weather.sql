-- uses: started_rounds, measured_weather
SELECT season_id, air_temp, humidity, pressure, rainfall, track_temp, wind_direction, wind_speed,
       round_no, event_name, time_ms / 1000 AS time_seconds
FROM measured_weather JOIN started_rounds USING (season_id, round_no)
