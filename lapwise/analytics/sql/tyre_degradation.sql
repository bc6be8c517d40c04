-- uses: unique_laps
SELECT season_id, round_no, driver_number, stint, compound, count(*) AS laps,
       avg(lap_time_ms) AS mean_ms,
       round(1000000 * (laps * sum(tyre_life * lap_time_ms) - sum(tyre_life) * sum(lap_time_ms))
             / (laps * sum(tyre_life * tyre_life) - sum(tyre_life) ** 2)) / 1e6 AS ms_per_lap
FROM unique_laps
WHERE is_accurate AND stint IS NOT NULL AND compound IS NOT NULL
  AND tyre_life IS NOT NULL AND lap_time_ms IS NOT NULL
GROUP BY season_id, round_no, driver_number, stint, compound
HAVING count(DISTINCT tyre_life) >= 3
