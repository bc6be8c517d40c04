-- uses: race_calendar
SELECT session_key, race.season_id, race.round_no AS feed_round,
       min(event.round_no) AS official_round, official_round - feed_round AS shift
FROM race_calendar race
LEFT JOIN event_schedule event ON event.season_id = race.season_id AND session5_utc = start_time
GROUP BY session_key, race.season_id, race.round_no
