-- uses: feed_tyre_strategy, core_tyre_strategy
SELECT 'feed' AS source, * EXCLUDE (row_id) FROM feed_tyre_strategy
UNION ALL
SELECT 'core', * FROM core_tyre_strategy
WHERE season_id NOT IN (SELECT season_id FROM feed_tyre_strategy)
