-- uses: feed_tyre_strategy, feed_pit_stops, feed_fastest_laps, feed_weather
SELECT 'lap_by_lap_data' AS table_name, season_id, round_no, event_name, NULL::INT AS position_no,
       lap_time_seconds AS amount
FROM feed_lap_table
UNION ALL SELECT 'tyre_strategy', season_id, round_no, event_name, NULL, total_laps
          FROM feed_tyre_strategy
UNION ALL SELECT 'pit_stop_summary', season_id, round_no, event_name, NULL, pit_in_seconds
          FROM feed_pit_stops
UNION ALL SELECT 'fastest_laps', season_id, round_no, event_name, NULL, lap_time_seconds
          FROM feed_fastest_laps
UNION ALL SELECT 'weather_data', season_id, round_no, event_name, NULL, track_temp
          FROM feed_weather
