-- uses: complete_race_results
SELECT season_id, abbreviation AS driver, team_name AS team, round_no, event_name AS event,
       position_no AS finish_position,
       round(100 * sum(position_no) OVER recent / count(*) OVER recent) / 100
           AS rolling_3race_avg_position
FROM complete_race_results
WHERE position_no IS NOT NULL
WINDOW recent AS (
    PARTITION BY season_id, abbreviation ORDER BY round_no, driver_number
    ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
