-- uses: championship_table_by_round
WITH leaders AS (
    SELECT season_id, round_no, points, min(driver_number) AS driver_number
    FROM championship_table_by_round
    WHERE standing = 1
    GROUP BY ALL
), spells AS (
    SELECT *,
           row_number() OVER (PARTITION BY season_id ORDER BY round_no)
           - row_number() OVER (PARTITION BY season_id, driver_number ORDER BY round_no) AS spell
    FROM leaders
)
SELECT season_id, min(round_no) AS from_round, max(round_no) AS to_round, driver_number,
       count(*) AS rounds_led, arg_min(points, round_no) AS points_at_takeover
FROM spells
GROUP BY season_id, driver_number, spell
