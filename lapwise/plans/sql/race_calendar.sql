-- uses: timed_sessions
WITH races AS (
    SELECT *, row_number() OVER (
               PARTITION BY season_id ORDER BY start_time NULLS LAST, session_key)::INT AS round_no
    FROM timed_sessions
    WHERE lower(session_name) = 'race' AND is_cancelled IS NOT TRUE
      AND end_time <= TIMESTAMPTZ '2026-08-30 15:00:00+00'
), names AS (
    SELECT * FROM feed_meetings
    QUALIFY row_id = max(row_id) OVER (PARTITION BY season_id, meeting_key)
)
SELECT session_key, season_id, round_no, coalesce(meeting_name, 'Round ' || round_no) AS event_name,
       start_time
FROM races LEFT JOIN names USING (season_id, meeting_key)
