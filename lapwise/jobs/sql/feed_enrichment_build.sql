-- uses: feed_tyre_strategy, feed_pit_stops, feed_fastest_laps, feed_weather
SELECT table_name, season_id, round_no, sum(weight)::BIGINT AS row_count
FROM (
    SELECT unnest(['lap_by_lap_data', 'tyre_strategy', 'pit_stop_summary', 'fastest_laps',
                   'weather_data']) AS table_name, season_id, round_no, 0 AS weight
    FROM race_calendar
    UNION ALL SELECT 'lap_by_lap_data', season_id, round_no, 1 FROM feed_lap_table
    UNION ALL SELECT 'tyre_strategy', season_id, round_no, 1 FROM feed_tyre_strategy
    UNION ALL SELECT 'pit_stop_summary', season_id, round_no, 1 FROM feed_pit_stops
    UNION ALL SELECT 'fastest_laps', season_id, round_no, 1 FROM feed_fastest_laps
    UNION ALL SELECT 'weather_data', season_id, round_no, 1 FROM feed_weather
)
GROUP BY ALL
