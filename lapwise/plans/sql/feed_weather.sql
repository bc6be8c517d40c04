-- uses: race_calendar, current_feed_readings
SELECT session_key, reading_no, season_id, air_temp, humidity, pressure, rainfall, track_temp,
       wind_direction, wind_speed, round_no, event_name,
       (epoch_us(read_at) - epoch_us(start_time)) / 1e6 AS time_seconds
FROM current_feed_readings JOIN race_calendar USING (session_key)
