SELECT vendor, window_depth,
       count(*) FILTER (earlier IS NULL) AS new_bars,
       count(*) FILTER (earlier IS NOT NULL AND earlier IS DISTINCT FROM prices) AS revised_bars,
       count(*) FILTER (earlier IS NOT DISTINCT FROM prices) AS unchanged_bars
FROM (SELECT *,
             lag(prices)
                 OVER (PARTITION BY instrument, timeframe, bar_time ORDER BY fetch_order)
                 AS earlier,
             dense_rank()
                 OVER (PARTITION BY vendor, fetch_id, instrument ORDER BY bar_time DESC) - 1
                 AS window_depth
      FROM deliveries)
WHERE job = 'hourly'
GROUP BY 1, 2
