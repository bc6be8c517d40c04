-- uses: unique_results
SELECT venue, grid_position, count(*) AS starts, count(*) FILTER (position_no = 1) AS wins,
       count(*) FILTER (position_no BETWEEN 1 AND 3) AS podiums, avg(position_no) AS avg_finish,
       median(position_no) AS median_finish
FROM unique_results JOIN event_schedule USING (season_id, round_no)
WHERE kind = 'R' AND venue IS NOT NULL AND grid_position IS NOT NULL AND position_no IS NOT NULL
GROUP BY ALL
