-- uses: unique_results
SELECT season_id, team_name, count(*) AS entries,
       count(*) FILTER (status = 'Finished') AS finished,
       count(*) FILTER (status = 'Lapped') AS lapped,
       count(*) FILTER (status = 'Retired') AS retired,
       count(*) FILTER (status = 'Did not start') AS not_started,
       entries - finished - lapped - retired - not_started AS other,
       (finished + lapped) / nullif(entries - not_started, 0) AS finish_rate
FROM unique_results
WHERE kind = 'R'
GROUP BY season_id, team_name
