-- uses: complete_race_results
WITH spread AS (
    SELECT season_id, abbreviation AS driver, team_name AS team, count(*) AS races_completed,
           round(100 * sum(position_no) / count(*)) / 100 AS avg_finish,
           round(sqrt(
               10000 * (count(*) * sum(position_no * position_no) - sum(position_no) ** 2)
               / (count(*) * (count(*) - 1)))) / 100 AS finish_stddev
    FROM complete_race_results
    WHERE position_no IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 5
)
SELECT *, rank() OVER (PARTITION BY season_id ORDER BY finish_stddev)::INT AS consistency_rank
FROM spread
