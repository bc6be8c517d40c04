-- uses: current_feed_laps
SELECT session_key,
       CASE WHEN driver_number IS NULL OR lap_number IS NULL THEN 'no_key'
            WHEN session_key NOT IN (SELECT session_key FROM feed_sessions) THEN 'unknown_session'
            WHEN row_id NOT IN (SELECT row_id FROM current_feed_laps) THEN 'superseded'
            WHEN lap_duration <= 0 THEN 'bad_time'
            WHEN surplus IS NULL THEN 'incomplete'
            WHEN abs(surplus) > 0.0015 THEN 'sector_mismatch'
            ELSE 'ok' END AS verdict,
       count(*) AS row_count
FROM (SELECT *, duration_sector_1 + duration_sector_2 + duration_sector_3 - lap_duration AS surplus
      FROM feed_laps)
GROUP BY ALL
