-- uses: unique_laps
WITH racing AS (
    SELECT season_id, round_no, lap.lap_number, driver_number, earlier.end_ms AS began_ms,
           lap.end_ms
    FROM unique_laps lap JOIN unique_laps earlier USING (season_id, round_no, driver_number)
    WHERE earlier.lap_number = lap.lap_number - 1
      AND earlier.end_ms IS NOT NULL AND lap.end_ms IS NOT NULL
      AND lap.pit_in_ms IS NULL AND lap.pit_out_ms IS NULL
)
SELECT season_id, round_no, lap_number, count(DISTINCT a.driver_number) AS cars,
       count(*) FILTER (a.began_ms < b.began_ms AND a.end_ms > b.end_ms) AS overtakes
FROM racing a JOIN racing b USING (season_id, round_no, lap_number)
GROUP BY ALL
