-- uses: unique_laps
WITH chases AS (
    SELECT season_id, round_no, driver_number, lap_number + 1 AS lap_number,
           lag(driver_number) OVER on_track AS rival_number,
           end_ms - lag(end_ms) OVER on_track AS gap_before_ms
    FROM unique_laps
    WHERE end_ms IS NOT NULL
    WINDOW on_track AS (PARTITION BY season_id, round_no, lap_number ORDER BY end_ms, driver_number)
), stops AS (
    SELECT season_id, round_no, driver_number, lap_number
    FROM unique_laps
    WHERE pit_in_ms IS NOT NULL
), attempts AS (
    SELECT season_id, round_no, chases.driver_number, chases.lap_number AS pit_lap, rival_number,
           min(answer.lap_number) AS rival_pit_lap, gap_before_ms
    FROM chases
    JOIN stops USING (season_id, round_no, driver_number, lap_number)
    JOIN stops answer USING (season_id, round_no)
    WHERE answer.driver_number = rival_number AND answer.lap_number >= chases.lap_number
    GROUP BY ALL
)
SELECT attempts.*, own.end_ms - rival.end_ms AS gap_after_ms, gap_after_ms < 0 AS succeeded
FROM attempts
LEFT JOIN unique_laps own
       ON own.season_id = attempts.season_id AND own.round_no = attempts.round_no
      AND own.driver_number = attempts.driver_number AND own.lap_number = rival_pit_lap + 1
LEFT JOIN unique_laps rival
       ON rival.season_id = attempts.season_id AND rival.round_no = attempts.round_no
      AND rival.driver_number = rival_number AND rival.lap_number = rival_pit_lap + 1
WHERE rival_pit_lap - pit_lap BETWEEN 1 AND 3
