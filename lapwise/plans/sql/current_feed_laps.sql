SELECT * FROM feed_laps
WHERE driver_number IS NOT NULL AND lap_number IS NOT NULL
QUALIFY row_id = max(row_id) OVER (PARTITION BY session_key, driver_number, lap_number)
