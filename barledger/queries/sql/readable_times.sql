-- Every readable time text, with its wall time and the offset written after it.
SELECT time_text, part, try_cast(part.date || part.clock AS TIMESTAMP) AS bar_time,
       CASE WHEN part.zone = 'Z' THEN 0
            WHEN part.zone <> '' THEN if(part.zone[1] = '-', -1, 1)
                 * (try_cast(part.zone[2:3] AS INT) * 60 + try_cast(part.zone[5:6] AS INT))
       END AS offset_minutes
FROM (SELECT time_text, regexp_extract(
                 trim(time_text, ' '),
                 '^(\d{4}-\d\d-\d\d)(?:([ T]\d\d:[0-5]\d(?::[0-5]\d(?:\.\d{1,6})?)?)'
                 || '(Z|[+-]\d\d:[0-5]\d)?)?$',
                 ['date', 'clock', 'zone']) AS part
      FROM (SELECT time_text FROM raw_rows UNION SELECT time_text FROM wide_frames))
WHERE year(bar_time) BETWEEN 1900 AND 2199 AND part.clock[2:3] < '24'
  AND coalesce(abs(offset_minutes), 0) <= 18 * 60
