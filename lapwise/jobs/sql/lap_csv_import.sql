SELECT season_id, round_no, driver_number, nullif(driver, '') AS driver, lap_number, stint,
       nullif(compound, '') AS compound, tyre_life, fresh_tyre, is_accurate,
       floor(lap_time_ms / 86400000)::BIGINT || if(lap_time_ms < 0, ' days +', ' days ')
           || replace(strftime(epoch_ms(lap_time_ms), '%H:%M:%S.%f'), '.000000', '')
           AS lap_time_text,
       lap_time_ms, sector1_ms, sector2_ms, sector3_ms, pit_in_ms, pit_out_ms
FROM session_laps
