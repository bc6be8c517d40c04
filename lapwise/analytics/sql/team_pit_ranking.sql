-- uses: current_feed_pits
WITH stops AS (
    SELECT season_id, session_key, driver_number, round(lane_duration * 1000)::BIGINT AS lane_ms,
           lane_ms - median(lane_ms) OVER (PARTITION BY session_key) AS excess_ms
    FROM current_feed_pits JOIN feed_sessions USING (session_key)
    WHERE lower(session_name) = 'race' AND is_cancelled IS NOT TRUE AND lane_duration > 0
), teams AS (
    SELECT session_key, driver_number, arg_max(team_name, row_id) AS team_name
    FROM feed_drivers
    WHERE team_name IS NOT NULL
    GROUP BY ALL
)
SELECT season_id, team_name, count(*) AS stops, min(lane_ms) AS fastest_ms,
       median(excess_ms) AS median_excess_ms,
       rank() OVER (PARTITION BY season_id ORDER BY median_excess_ms)::INT AS team_rank
FROM stops JOIN teams USING (session_key, driver_number)
GROUP BY season_id, team_name
