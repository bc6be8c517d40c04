-- uses: timed_sessions, current_feed_laps, unique_laps
WITH pairs AS (
    SELECT session_key, season_id, round_no
    FROM timed_sessions JOIN event_schedule USING (season_id)
    WHERE lower(session_name) = 'race' AND session5_utc = start_time
), laps AS (
    SELECT session_key, season_id, round_no,
           CASE WHEN feed.landed_at IS NULL THEN 'core'
                WHEN core.landed_at IS NULL THEN 'feed'
                WHEN abs(lap_duration * 1000 - lap_time_ms) < 0.5 THEN 'equal'
                WHEN lap_duration IS NULL AND lap_time_ms IS NULL THEN 'equal'
                ELSE 'different' END AS outcome
    FROM (SELECT * FROM pairs JOIN current_feed_laps USING (session_key)) feed
    FULL JOIN (SELECT * FROM pairs JOIN unique_laps USING (season_id, round_no)) core
        USING (session_key, season_id, round_no, driver_number, lap_number)
)
SELECT session_key, season_id, round_no, count(*) FILTER (outcome = 'equal') AS equal_laps,
       count(*) FILTER (outcome = 'different') AS different_laps,
       count(*) FILTER (outcome = 'core') AS core_only,
       count(*) FILTER (outcome = 'feed') AS feed_only
FROM laps
GROUP BY ALL
HAVING core_only < count(*) AND feed_only < count(*)
