-- uses: core_lap_table
SELECT season_id, round_no, event_name, driver, lap_number, stint, compound, pit_in_seconds,
       pit_out_seconds
FROM core_lap_table
WHERE coalesce(pit_in_seconds, pit_out_seconds) IS NOT NULL
