SELECT 'core' AS source, season_id, round_no, NULL::BIGINT AS session_key, driver_number,
       lap_number, compound, lap_time_ms / 1000 AS lap_time_seconds,
       sector1_ms / 1000 AS sector1_seconds, sector2_ms / 1000 AS sector2_seconds,
       sector3_ms / 1000 AS sector3_seconds
FROM session_laps
UNION ALL
SELECT 'feed', NULL, NULL, session_key, driver_number, lap_number, NULL, lap_duration,
       duration_sector_1, duration_sector_2, duration_sector_3
FROM feed_laps
