-- uses: unique_results
WITH stints AS (
    SELECT season_id, round_no, driver_number, stint,
           coalesce(any_value(compound ORDER BY lap_number), 'UNKNOWN') AS compound
    FROM session_laps
    WHERE stint IS NOT NULL
    GROUP BY ALL
), cars AS (
    SELECT season_id, round_no, driver_number, string_agg(compound, '-' ORDER BY stint) AS strategy
    FROM stints
    GROUP BY ALL
)
SELECT venue, strategy, count(*) AS cars, count(*) FILTER (position_no = 1) AS wins,
       avg(position_no) AS avg_finish, avg(coalesce(points, 0)) AS avg_points
FROM cars
JOIN unique_results USING (season_id, round_no, driver_number)
JOIN event_schedule USING (season_id, round_no)
WHERE kind = 'R' AND position_no IS NOT NULL AND venue IS NOT NULL
GROUP BY ALL
