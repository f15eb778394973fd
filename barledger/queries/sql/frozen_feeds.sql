SELECT instrument, min(bar_time) AS first_time, max(bar_time) AS last_time, count(*) AS bars,
       count(*) FILTER (open_px = close_px AND high_px = close_px AND low_px = close_px)
           AS flat_bars,
       close_px
FROM (SELECT *, row_number() OVER (PARTITION BY instrument ORDER BY bar_time)
                - row_number() OVER (PARTITION BY instrument, close_px ORDER BY bar_time) AS stretch
      FROM stored_bars WHERE timeframe = '1h')
GROUP BY instrument, close_px, stretch HAVING count(*) >= 6
