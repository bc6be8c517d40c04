-- uses: race_calendar, driver_directory, current_feed_pits
SELECT lap.row_id, race.season_id, code.driver, lap.driver_number, lap.lap_number,
       tyre.stint_number AS stint, tyre.compound,
       tyre.tyre_age_at_start + lap.lap_number - tyre.lap_start AS tyre_life,
       tyre.row_id IS NOT NULL AND (
           tyre.tyre_age_at_start IS NOT DISTINCT FROM 0
           OR lap.session_key NOT IN (
               SELECT session_key FROM feed_stints WHERE tyre_age_at_start IS NOT NULL)
       ) AS fresh_tyre,
       (lap_duration + duration_sector_1 + duration_sector_2 + duration_sector_3) IS NOT NULL
           AS is_accurate,
       (epoch_us(left_pits.entered) - epoch_us(race.start_time)) / 1e6 + left_pits.lane_duration
           AS pit_out_seconds,
       (epoch_us(came_in.entered) - epoch_us(race.start_time)) / 1e6 AS pit_in_seconds,
       race.round_no, race.event_name, lap_duration AS lap_time_seconds,
       duration_sector_1 AS sector1_seconds, duration_sector_2 AS sector2_seconds,
       duration_sector_3 AS sector3_seconds
FROM feed_laps lap
JOIN race_calendar race ON race.session_key = lap.session_key
LEFT JOIN driver_directory code
       ON code.session_key = lap.session_key AND code.driver_number = lap.driver_number
LEFT JOIN feed_stints tyre
       ON tyre.session_key = lap.session_key AND tyre.driver_number = lap.driver_number
      AND lap.lap_number BETWEEN tyre.lap_start AND tyre.lap_end
LEFT JOIN current_feed_pits came_in
       ON came_in.session_key = lap.session_key AND came_in.driver_number = lap.driver_number
      AND came_in.lap_number = lap.lap_number
LEFT JOIN current_feed_pits left_pits
       ON left_pits.session_key = lap.session_key AND left_pits.driver_number = lap.driver_number
      AND left_pits.lap_number = lap.lap_number - 1
QUALIFY 1 = row_number() OVER (PARTITION BY lap.row_id ORDER BY tyre.row_id)
