SELECT season_id, round_no, event_name
FROM event_schedule
WHERE event_format IS DISTINCT FROM 'testing'
  AND session1_utc < TIMESTAMPTZ '2026-08-30 15:00:00+00'
