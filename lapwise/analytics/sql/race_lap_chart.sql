-- uses: unique_laps
WITH ordered AS (
    SELECT season_id, round_no, lap_number, driver_number,
           (row_number() OVER on_track)::INT AS running_position,
           end_ms - first_value(end_ms) OVER on_track AS gap_to_leader_ms,
           end_ms - lag(end_ms) OVER on_track AS interval_ms
    FROM unique_laps
    WHERE end_ms IS NOT NULL
    WINDOW on_track AS (PARTITION BY season_id, round_no, lap_number ORDER BY end_ms, driver_number)
)
SELECT lap.*, earlier.running_position - lap.running_position AS places_gained
FROM ordered lap
LEFT JOIN (SELECT * REPLACE (lap_number + 1 AS lap_number) FROM ordered) earlier
    USING (season_id, round_no, lap_number, driver_number)
