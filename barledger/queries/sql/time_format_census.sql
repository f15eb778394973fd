SELECT origin,
       CASE WHEN time_broken THEN 'broken'
            WHEN bar_time IS NULL THEN 'missing'
            WHEN len(part.clock) = 0 THEN 'date'
            WHEN len(part.clock) = len(' HH:mm') THEN 'minute'
            WHEN len(part.clock) = len(' HH:mm:ss') THEN 'second'
            ELSE 'fraction' END AS shape,
       coalesce(part.clock LIKE 'T%', false) AS t_separator,
       offset_minutes IS NOT NULL AS has_offset,
       count(*) AS texts, min(bar_time) AS first_time, max(bar_time) AS last_time
FROM read_rows GROUP BY 1, 2, 3, 4
