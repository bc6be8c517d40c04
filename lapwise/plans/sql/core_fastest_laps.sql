-- uses: core_lap_table
SELECT season_id, round_no, event_name, driver, lap_number, compound, lap_time_seconds
FROM core_lap_table
WHERE driver IS NOT NULL AND lap_time_seconds IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY season_id, round_no, driver ORDER BY lap_time_seconds, lap_number, driver_number)
