SELECT *,
       try_cast(regexp_replace(date_start, '(T[\d:.]+)$', '\1Z') AS TIMESTAMPTZ) AS start_time,
       try_cast(regexp_replace(date_end, '(T[\d:.]+)$', '\1Z') AS TIMESTAMPTZ) AS end_time
FROM feed_sessions
