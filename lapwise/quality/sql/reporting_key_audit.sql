-- uses: season_schedule, driver_master, constructor_master, driver_standings_current
-- uses: constructor_points_breakdown, qualifying_results, driver_points_per_round
-- uses: core_tyre_strategy, core_pit_laps, core_fastest_laps, core_weather
WITH keyed (table_name, season_id, key, driver, team) AS (
    SELECT 'season_schedule', season_id, round_no::VARCHAR, NULL::VARCHAR, NULL::VARCHAR
    FROM season_schedule
    UNION ALL SELECT 'driver_master', season_id, driver_code, NULL, NULL FROM driver_master
    UNION ALL SELECT 'driver_standings_current', season_id, driver_code, NULL, NULL
              FROM driver_standings_current
    UNION ALL SELECT 'constructor_master', season_id, constructor_name, NULL, NULL
              FROM constructor_master
    UNION ALL SELECT 'constructor_standings_current', season_id, constructor_name, NULL, NULL
              FROM constructor_standings_current
    UNION ALL SELECT 'constructor_points_breakdown', season_id, constructor_name, NULL, NULL
              FROM constructor_points_breakdown
    UNION ALL SELECT 'qualifying_results', season_id, round_no || '/' || abbreviation,
                     abbreviation, team_name
              FROM qualifying_results
    UNION ALL SELECT 'complete_race_results', season_id, round_no || '/' || abbreviation,
                     abbreviation, team_name
              FROM complete_race_results
    UNION ALL SELECT 'driver_points_per_round', season_id, round_no || '/' || abbreviation,
                     abbreviation, team_name
              FROM driver_points_per_round
    UNION ALL SELECT 'lap_by_lap_data', season_id, round_no || '/' || lap_number || '/' || driver,
                     driver, NULL
              FROM core_lap_table
    UNION ALL SELECT 'pit_stop_summary', season_id, round_no || '/' || lap_number || '/' || driver,
                     driver, NULL
              FROM core_pit_laps
    UNION ALL SELECT 'tyre_strategy', season_id, round_no || '/' || stint || '/' || driver,
                     driver, NULL
              FROM core_tyre_strategy
    UNION ALL SELECT 'fastest_laps', season_id, round_no || '/' || driver, driver, NULL
              FROM core_fastest_laps
    UNION ALL SELECT 'weather_data', season_id, round_no || '/' || time_seconds, NULL, NULL
              FROM core_weather
)
SELECT table_name, season_id, count(*) AS row_count, count(*) - count(key) AS null_keys,
       count(key) - count(DISTINCT key) AS surplus_rows,
       count(driver) FILTER (NOT EXISTS (
           FROM driver_master known
           WHERE known.season_id = keyed.season_id AND driver_code = driver)) AS unknown_drivers,
       count(team) FILTER (NOT EXISTS (
           FROM constructor_master known
           WHERE known.season_id = keyed.season_id AND constructor_name = team)) AS unknown_teams
FROM keyed
GROUP BY table_name, season_id
