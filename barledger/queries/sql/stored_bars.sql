-- The last usable history line per series and second.
SELECT * REPLACE (date_trunc('second', bar_time) AS bar_time)
FROM lines
WHERE complete AND instrument IS NOT NULL AND timeframe IS NOT NULL
QUALIFY line_no = max(line_no)
                  OVER (PARTITION BY instrument, timeframe, date_trunc('second', bar_time))
