WITH bests AS (
    SELECT venue, event_date, season_id, round_no, driver_number, lap_time_ms
    FROM session_laps JOIN event_schedule USING (season_id, round_no)
    WHERE is_accurate AND lap_time_ms > 0 AND venue IS NOT NULL AND event_date IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY season_id, round_no ORDER BY lap_time_ms, lap_number, driver_number)
)
SELECT *, min(lap_time_ms) OVER (
           PARTITION BY venue ORDER BY event_date, season_id, round_no
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - lap_time_ms AS improvement_ms
FROM bests
QUALIFY coalesce(improvement_ms > 0, TRUE)
