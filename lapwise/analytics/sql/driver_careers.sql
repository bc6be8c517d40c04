-- uses: unique_results
WITH races AS (
    SELECT *, row_number() OVER (
               PARTITION BY driver_id
               ORDER BY event_date, season_id, round_no, driver_number) AS nth
    FROM unique_results JOIN event_schedule USING (season_id, round_no)
    WHERE kind = 'R' AND driver_id IS NOT NULL AND event_date IS NOT NULL
), streaks AS (
    SELECT *, nth - max(CASE WHEN points > 0 THEN 0 ELSE nth END)
                    OVER (PARTITION BY driver_id ORDER BY nth) AS streak
    FROM races
)
SELECT driver_id, count(*) AS entries, count(DISTINCT season_id) AS seasons,
       count(DISTINCT series_id) AS series, count(*) FILTER (position_no = 1) AS wins,
       count(*) FILTER (position_no BETWEEN 1 AND 3) AS podiums,
       sum(coalesce(points, 0)) AS points, min(event_date) AS first_race,
       max(event_date) AS last_race, max(streak) AS longest_scoring_streak
FROM streaks
GROUP BY driver_id
