SELECT session_key, driver_number, name_acronym AS driver
FROM feed_drivers
WHERE driver_number IS NOT NULL AND name_acronym <> ''
QUALIFY row_id = max(row_id) OVER (PARTITION BY session_key, driver_number)
