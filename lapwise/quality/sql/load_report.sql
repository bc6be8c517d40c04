-- uses: started_rounds
WITH delivered AS (
    SELECT season_id, round_no, 'qualifying' AS dataset, landed_at
    FROM session_results WHERE kind = 'Q'
    UNION ALL SELECT season_id, round_no, 'race', landed_at FROM session_results WHERE kind = 'R'
    UNION ALL SELECT season_id, round_no, 'laps', landed_at FROM session_laps
    UNION ALL SELECT season_id, round_no, 'weather', landed_at FROM session_weather
), expected AS (
    SELECT season_id, round_no, unnest(['qualifying', 'race', 'laps', 'weather']) AS dataset
    FROM started_rounds
)
SELECT season_id, round_no, dataset, count(landed_at) AS row_count, row_count = 0 AS missing,
       max(landed_at) AS last_landed_at
FROM expected LEFT JOIN delivered USING (season_id, round_no, dataset)
GROUP BY season_id, round_no, dataset
