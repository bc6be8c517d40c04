-- uses: unique_results
WITH drivers AS (
    SELECT season_id, team_name, driver_number, count(*) AS entries,
           count(*) FILTER (position_no = 1) AS wins, sum(coalesce(points, 0)) AS points
    FROM unique_results
    WHERE kind = 'R'
    GROUP BY ALL
)
SELECT 'driver' AS grain, *,
       points / nullif(sum(points) OVER (PARTITION BY season_id, team_name), 0) AS share_of_parent
FROM drivers
UNION ALL
SELECT 'team', season_id, team_name, NULL, sum(entries)::BIGINT, sum(wins)::BIGINT, sum(points),
       sum(points) / nullif(sum(sum(points)) OVER (PARTITION BY season_id), 0)
FROM drivers GROUP BY season_id, team_name
UNION ALL
SELECT 'season', season_id, NULL, NULL, sum(entries)::BIGINT, sum(wins)::BIGINT, sum(points),
       sum(points) / nullif(sum(sum(points)) OVER (), 0)
FROM drivers GROUP BY season_id
UNION ALL
SELECT 'all', NULL, NULL, NULL, sum(entries)::BIGINT, sum(wins)::BIGINT, sum(points), NULL
FROM drivers HAVING count(*) > 0
