-- uses: current_feed_laps
WITH millis AS (
    SELECT session_key, driver_number, round(duration_sector_1 * 1000)::BIGINT AS s1,
           round(duration_sector_2 * 1000)::BIGINT AS s2,
           round(duration_sector_3 * 1000)::BIGINT AS s3, round(lap_duration * 1000)::BIGINT AS lap
    FROM current_feed_laps
)
SELECT session_key, driver_number, min(s1) FILTER (s1 > 0) AS best_sector1_ms,
       min(s2) FILTER (s2 > 0) AS best_sector2_ms, min(s3) FILTER (s3 > 0) AS best_sector3_ms,
       min(lap) FILTER (lap > 0) AS best_lap_ms,
       best_sector1_ms + best_sector2_ms + best_sector3_ms AS ideal_lap_ms,
       best_lap_ms - ideal_lap_ms AS time_left_ms
FROM millis
GROUP BY session_key, driver_number
