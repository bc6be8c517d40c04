-- uses: complete_race_results, qualifying_results
SELECT season_id, round_no, race.event_name AS event, abbreviation AS driver,
       race.team_name AS team, qualifying.position_no AS grid_position,
       race.position_no AS finish_position,
       qualifying.position_no - race.position_no AS places_gained
FROM complete_race_results race
JOIN qualifying_results qualifying USING (season_id, round_no, abbreviation)
WHERE race.position_no IS NOT NULL AND qualifying.position_no IS NOT NULL
