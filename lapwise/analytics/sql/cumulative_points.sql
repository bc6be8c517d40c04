-- uses: complete_race_results
SELECT season_id, round_no, abbreviation AS driver, team_name AS team, sum(points) AS round_points,
       sum(sum(points)) OVER (PARTITION BY season_id, abbreviation ORDER BY round_no)
           AS cumulative_points
FROM complete_race_results
GROUP BY season_id, round_no, abbreviation, team_name
