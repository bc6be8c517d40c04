-- uses: newest_standings, unique_results
SELECT official.season_id, entrant_id AS driver_id, after_round, official.points AS official_points,
       coalesce(sum(result.points) FILTER (result.kind = 'R'), 0) AS race_points,
       coalesce(sum(result.points) FILTER (result.kind = 'S'), 0) AS sprint_points,
       official_points - race_points - sprint_points AS unexplained
FROM newest_standings official
LEFT JOIN unique_results result
       ON result.season_id = official.season_id AND result.driver_id = entrant_id
      AND round_no <= after_round
WHERE official.kind = 'driver'
GROUP BY official.season_id, entrant_id, after_round, official.points
