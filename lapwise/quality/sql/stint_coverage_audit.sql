WITH laps AS (
    SELECT lap.session_key, lap.driver_number, lap_number, count(DISTINCT stint.row_id) AS claims
    FROM feed_laps lap
    LEFT JOIN feed_stints stint
           ON stint.session_key = lap.session_key AND stint.driver_number = lap.driver_number
          AND lap_number BETWEEN lap_start AND lap_end
    WHERE lap.driver_number IS NOT NULL AND lap_number IS NOT NULL
    GROUP BY ALL
)
SELECT session_key, driver_number, count(*) AS laps,
       count(*) FILTER (claims = 0) AS uncovered_laps,
       count(*) FILTER (claims > 1) AS contested_laps,
       min(lap_number) FILTER (claims <> 1) AS first_problem_lap
FROM laps
GROUP BY ALL
