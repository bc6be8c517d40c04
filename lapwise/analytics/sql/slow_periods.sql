-- uses: unique_laps
WITH paces AS (
    SELECT DISTINCT season_id, round_no, lap_number,
           median(lap_time_ms) OVER (PARTITION BY season_id, round_no, lap_number) AS lap_ms,
           median(lap_time_ms) OVER (PARTITION BY season_id, round_no) AS race_ms
    FROM unique_laps
    WHERE lap_time_ms > 0
), slow AS (
    SELECT *, lap_number - row_number() OVER (PARTITION BY season_id, round_no ORDER BY lap_number)
               AS period
    FROM paces
    WHERE lap_ms > 1.25 * race_ms
)
SELECT season_id, round_no, min(lap_number) AS from_lap, max(lap_number) AS to_lap,
       max(lap_ms / race_ms) AS worst_ratio
FROM slow
GROUP BY season_id, round_no, period
