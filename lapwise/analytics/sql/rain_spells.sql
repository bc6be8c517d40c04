-- uses: unique_laps
WITH readings AS (
    SELECT *, count(*) FILTER (NOT rainfall)
                  OVER (PARTITION BY season_id, round_no ORDER BY time_ms) AS dry_so_far
    FROM (SELECT DISTINCT season_id, round_no, time_ms, rainfall FROM session_weather)
), spells AS (
    SELECT season_id, round_no, min(time_ms) AS from_ms, max(time_ms) AS to_ms,
           count(*) AS readings
    FROM readings
    WHERE rainfall
    GROUP BY season_id, round_no, dry_so_far
)
SELECT spells.*, count(lap_number) AS laps,
       count(*) FILTER (compound IN ('INTERMEDIATE', 'WET')) AS wet_tyre_laps
FROM spells
LEFT JOIN unique_laps lap
       ON lap.season_id = spells.season_id AND lap.round_no = spells.round_no
      AND lap_start_ms BETWEEN from_ms AND to_ms
GROUP BY ALL
