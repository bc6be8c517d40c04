-- uses: unique_results
WITH scores AS (
    SELECT * FROM unique_results WHERE kind IN ('R', 'S')
), totals AS (
    SELECT rounds.season_id, rounds.round_no, driver_number, sum(coalesce(points, 0)) AS points,
           count(*) FILTER (kind = 'R' AND position_no = 1) AS wins
    FROM (SELECT DISTINCT season_id, round_no FROM scores) rounds
    JOIN scores ON scores.season_id = rounds.season_id AND scores.round_no <= rounds.round_no
    GROUP BY ALL
), ranked AS (
    SELECT *,
           rank() OVER (PARTITION BY season_id, round_no ORDER BY points DESC, wins DESC)::INT
               AS standing,
           max(points) OVER (PARTITION BY season_id, round_no) - points AS gap_to_leader
    FROM totals
)
SELECT *,
       lag(standing) OVER (PARTITION BY season_id, driver_number ORDER BY round_no) - standing
           AS places_moved
FROM ranked
