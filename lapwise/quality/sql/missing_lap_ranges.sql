WITH expected AS (
    SELECT session_key, driver_number, unnest(generate_series(1, max(lap_number))) AS lap_number
    FROM feed_laps
    WHERE driver_number IS NOT NULL
    GROUP BY session_key, driver_number
), missing AS (
    SELECT *, lap_number - row_number() OVER (
               PARTITION BY session_key, driver_number ORDER BY lap_number) AS run
    FROM expected ANTI JOIN feed_laps USING (session_key, driver_number, lap_number)
)
SELECT session_key, driver_number, min(lap_number)::INT AS first_missing,
       max(lap_number)::INT AS last_missing, count(*)::INT AS laps_missing
FROM missing
GROUP BY session_key, driver_number, run
