SELECT *, try_cast(regexp_replace(pit_date, '(T[\d:.]+)$', '\1Z') AS TIMESTAMPTZ) AS entered
FROM feed_pits
