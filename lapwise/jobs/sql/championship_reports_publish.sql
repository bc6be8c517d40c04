-- uses: driver_rolling_form, cumulative_points, driver_consistency, qualifying_race_delta
-- uses: constructor_momentum
SELECT report, season_id, count(*) AS row_count
FROM (
    SELECT 'driver_rolling_form' AS report, season_id FROM driver_rolling_form
    UNION ALL SELECT 'cumulative_points', season_id FROM cumulative_points
    UNION ALL SELECT 'driver_consistency', season_id FROM driver_consistency
    UNION ALL SELECT 'qualifying_race_delta', season_id FROM qualifying_race_delta
    UNION ALL SELECT 'constructor_momentum', season_id FROM constructor_momentum
)
GROUP BY ALL
