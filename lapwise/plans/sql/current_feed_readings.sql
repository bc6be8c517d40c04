WITH newest AS (
    SELECT session_key, row_id, body
    FROM weather_responses
    WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_array_length(body) > 0 END
    QUALIFY row_id = max(row_id) OVER (PARTITION BY session_key)
), elements AS (
    SELECT session_key, row_id, unnest(json_extract(body, '$[*]')) AS element,
           generate_subscripts(json_extract(body, '$[*]'), 1)::INT AS reading_no
    FROM newest
)
SELECT session_key, row_id, reading_no,
       try_cast(regexp_replace(element ->> 'date', '(T[\d:.]+)$', '\1Z') AS TIMESTAMPTZ) AS read_at,
       try_cast((element -> 'air_temperature')::VARCHAR AS DOUBLE) AS air_temp,
       try_cast((element -> 'humidity')::VARCHAR AS DOUBLE) AS humidity,
       try_cast((element -> 'pressure')::VARCHAR AS DOUBLE) AS pressure,
       try_cast((element -> 'rainfall')::VARCHAR AS DOUBLE) <> 0 AS rainfall,
       try_cast((element -> 'track_temperature')::VARCHAR AS DOUBLE) AS track_temp,
       trunc(try_cast((element -> 'wind_direction')::VARCHAR AS DOUBLE))::INT AS wind_direction,
       try_cast((element -> 'wind_speed')::VARCHAR AS DOUBLE) AS wind_speed
FROM elements
