-- uses: unique_results
SELECT season_id, team_name, a.driver_number AS driver_a, b.driver_number AS driver_b,
       count(*) FILTER (kind = 'Q') AS quali_duels,
       count(*) FILTER (kind = 'Q' AND a.position_no < b.position_no) AS quali_wins_a,
       count(*) FILTER (kind = 'Q' AND a.position_no > b.position_no) AS quali_wins_b,
       count(*) FILTER (kind = 'R') AS race_duels,
       count(*) FILTER (kind = 'R' AND a.position_no < b.position_no) AS race_wins_a,
       count(*) FILTER (kind = 'R' AND a.position_no > b.position_no) AS race_wins_b
FROM unique_results a JOIN unique_results b USING (season_id, round_no, kind, team_name)
WHERE kind IN ('Q', 'R') AND a.driver_number < b.driver_number
  AND a.position_no IS NOT NULL AND b.position_no IS NOT NULL
GROUP BY ALL
