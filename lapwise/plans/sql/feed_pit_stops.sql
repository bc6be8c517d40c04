-- uses: race_calendar, driver_directory, timed_pits
SELECT pit.row_id, race.season_id, race.round_no, race.event_name, code.driver, pit.lap_number,
       tyre.stint_number AS stint, tyre.compound,
       (epoch_us(pit.entered) - epoch_us(race.start_time)) / 1e6 AS pit_in_seconds,
       pit_in_seconds + pit.lane_duration AS pit_out_seconds
FROM timed_pits pit
JOIN race_calendar race ON race.session_key = pit.session_key
LEFT JOIN driver_directory code
       ON code.session_key = pit.session_key AND code.driver_number = pit.driver_number
LEFT JOIN feed_stints tyre
       ON tyre.session_key = pit.session_key AND tyre.driver_number = pit.driver_number
      AND pit.lap_number BETWEEN tyre.lap_start AND tyre.lap_end
QUALIFY 1 = row_number() OVER (PARTITION BY pit.row_id ORDER BY tyre.row_id)
