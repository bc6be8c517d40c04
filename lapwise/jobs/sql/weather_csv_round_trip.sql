-- uses: current_feed_readings, timed_sessions
SELECT session_key, reading_no,
       floor(time_micros / 86400e6)::BIGINT || if(time_micros < 0, ' days +', ' days ')
           || replace(strftime(make_timestamp(time_micros), '%H:%M:%S.%f'), '.000000', '')
           AS time_text,
       time_micros, CASE rainfall WHEN TRUE THEN 'True' WHEN FALSE THEN 'False' END AS rainfall_text
FROM (
    SELECT *, epoch_us(read_at) - epoch_us(start_time) AS time_micros
    FROM current_feed_readings JOIN timed_sessions USING (session_key)
)
