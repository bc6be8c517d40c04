-- uses: started_rounds
SELECT season_id, driver, driver_number, lap_number, stint, compound, tyre_life, fresh_tyre,
       is_accurate, pit_out_ms / 1000 AS pit_out_seconds, pit_in_ms / 1000 AS pit_in_seconds,
       round_no, event_name, lap_time_ms / 1000 AS lap_time_seconds,
       sector1_ms / 1000 AS sector1_seconds, sector2_ms / 1000 AS sector2_seconds,
       sector3_ms / 1000 AS sector3_seconds
FROM session_laps JOIN started_rounds USING (season_id, round_no)
