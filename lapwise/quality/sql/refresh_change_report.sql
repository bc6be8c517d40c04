WITH versions AS (
    SELECT landed_at, session_key,
           [epoch_us(date_start), lap_duration, duration_sector_1, duration_sector_2,
            duration_sector_3] AS timing,
           lag(timing) OVER (PARTITION BY session_key, driver_number, lap_number ORDER BY row_id)
               AS previous
    FROM feed_laps
    WHERE driver_number IS NOT NULL AND lap_number IS NOT NULL
)
SELECT landed_at, session_key, count(*) FILTER (previous IS NULL) AS inserted,
       count(previous) FILTER (previous IS DISTINCT FROM timing) AS updated,
       count(*) - inserted - updated AS unchanged, inserted + updated > 0 AS needs_publish
FROM versions
GROUP BY landed_at, session_key
