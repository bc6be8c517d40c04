-- uses: feed_lap_table
SELECT * FROM feed_lap_table
