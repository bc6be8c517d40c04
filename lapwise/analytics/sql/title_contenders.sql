-- uses: newest_standings
WITH outlook AS (
    SELECT entrant.season_id, entrant_id AS driver_id, coalesce(entrant.points, 0) AS points,
           count(round_no) AS rounds_left,
           count(*) FILTER (event_format = 'sprint_qualifying') AS sprints_left
    FROM newest_standings entrant
    LEFT JOIN event_schedule event
           ON event.season_id = entrant.season_id AND round_no > after_round
          AND event_format IS DISTINCT FROM 'testing'
    WHERE kind = 'driver'
    GROUP BY ALL
)
SELECT season_id, driver_id, points, rounds_left,
       points + 25 * rounds_left + 8 * sprints_left AS max_points,
       max_points >= max(points) OVER (PARTITION BY season_id) AS in_contention
FROM outlook
