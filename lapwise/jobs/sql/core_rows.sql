-- uses: season_schedule, driver_master, constructor_master, driver_standings_current
-- uses: constructor_points_breakdown, qualifying_results, driver_points_per_round
-- uses: core_tyre_strategy, core_pit_laps, core_fastest_laps, core_weather
SELECT 'season_schedule' AS table_name, season_id, round_no, event_name, NULL::INT AS position_no,
       NULL::DOUBLE AS amount
FROM season_schedule
UNION ALL SELECT 'driver_master', season_id, NULL, NULL, NULL, NULL FROM driver_master
UNION ALL SELECT 'constructor_master', season_id, NULL, NULL, NULL, NULL FROM constructor_master
UNION ALL SELECT 'driver_standings_current', season_id, NULL, NULL, position_no, points
          FROM driver_standings_current
UNION ALL SELECT 'constructor_standings_current', season_id, NULL, NULL, position_no, points
          FROM constructor_standings_current
UNION ALL SELECT 'constructor_points_breakdown', season_id, NULL, NULL, position_no, points
          FROM constructor_points_breakdown
UNION ALL SELECT 'qualifying_results', season_id, round_no, event_name, position_no, q1_seconds
          FROM qualifying_results
UNION ALL SELECT 'complete_race_results', season_id, round_no, event_name, position_no, points
          FROM complete_race_results
UNION ALL SELECT 'driver_points_per_round', season_id, round_no, event_name, position_no, points
          FROM driver_points_per_round
UNION ALL SELECT 'lap_by_lap_data', season_id, round_no, event_name, NULL, lap_time_seconds
          FROM core_lap_table
UNION ALL SELECT 'tyre_strategy', season_id, round_no, event_name, NULL, total_laps
          FROM core_tyre_strategy
UNION ALL SELECT 'pit_stop_summary', season_id, round_no, event_name, NULL, pit_in_seconds
          FROM core_pit_laps
UNION ALL SELECT 'fastest_laps', season_id, round_no, event_name, NULL, lap_time_seconds
          FROM core_fastest_laps
UNION ALL SELECT 'weather_data', season_id, round_no, event_name, NULL, track_temp
          FROM core_weather
