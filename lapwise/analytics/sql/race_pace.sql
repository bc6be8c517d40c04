-- uses: unique_laps
WITH clean AS (
    SELECT *, median(lap_time_ms) OVER (PARTITION BY season_id, round_no) AS field_ms
    FROM unique_laps
    WHERE is_accurate AND lap_time_ms > 0
)
SELECT season_id, round_no, driver_number, count(*) AS clean_laps, min(lap_time_ms) AS best_ms,
       median(lap_time_ms) AS median_ms, median_ms - field_ms AS gap_to_field_ms,
       rank() OVER (PARTITION BY season_id, round_no ORDER BY median_ms)::INT AS pace_rank
FROM clean
GROUP BY season_id, round_no, driver_number, field_ms
