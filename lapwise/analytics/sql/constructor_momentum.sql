-- uses: complete_race_results, constructor_standings_current
WITH recent AS (
    SELECT * FROM complete_race_results
    QUALIFY round_no > max(round_no) OVER (PARTITION BY season_id) - 3
)
SELECT season_id, constructor_id, constructor_name AS team, position_no AS season_position,
       points AS season_points,
       (SELECT sum(recent.points) FROM recent
        WHERE recent.season_id = standing.season_id
          AND recent.team_name = standing.constructor_name) AS points_last_3_rounds
FROM constructor_standings_current standing
