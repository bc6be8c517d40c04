-- uses: core_lap_table
SELECT season_id, round_no, event_name, driver, stint, compound,
       min(lap_number) AS stint_start_lap, max(lap_number) AS stint_end_lap,
       count(*) AS total_laps
FROM core_lap_table
WHERE event_name IS NOT NULL AND driver IS NOT NULL AND stint IS NOT NULL AND compound IS NOT NULL
GROUP BY ALL
