WITH classified AS (
    SELECT *, CASE WHEN http_status = 404 THEN 'no_data'
                   WHEN http_status = 429 THEN 'rate_limited'
                   WHEN http_status IS DISTINCT FROM 200 THEN 'failed'
                   WHEN json_valid(body) IS NOT TRUE THEN 'malformed'
                   WHEN json_type(body) <> 'ARRAY' THEN 'not_array'
                   WHEN json_array_length(body) = 0 THEN 'empty'
                   ELSE 'ok' END AS verdict
    FROM weather_responses
)
SELECT row_id, session_key, verdict,
       (CASE WHEN verdict = 'ok' THEN json_array_length(body) ELSE 0 END)::INT AS readings,
       row_id IS NOT DISTINCT FROM
           max(row_id) FILTER (verdict = 'ok') OVER (PARTITION BY session_key) AS is_current
FROM classified
