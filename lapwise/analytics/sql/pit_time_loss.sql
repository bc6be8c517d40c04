-- uses: unique_laps
WITH typical AS (
    SELECT season_id, round_no, driver_number, median(lap_time_ms) AS typical_ms
    FROM unique_laps
    WHERE is_accurate
    GROUP BY ALL
)
SELECT season_id, round_no, driver_number, lap_number,
       out_lap.pit_out_ms - in_lap.pit_in_ms AS lane_ms, in_lap.compound AS compound_off,
       out_lap.compound AS compound_on,
       in_lap.lap_time_ms + out_lap.lap_time_ms - 2 * typical_ms AS loss_ms
FROM unique_laps in_lap
LEFT JOIN (SELECT * REPLACE (lap_number - 1 AS lap_number) FROM unique_laps) out_lap
    USING (season_id, round_no, driver_number, lap_number)
LEFT JOIN typical USING (season_id, round_no, driver_number)
WHERE in_lap.pit_in_ms IS NOT NULL
