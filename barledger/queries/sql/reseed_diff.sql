SELECT instrument, timeframe,
       count(*) FILTER (state = 'stored') AS only_stored,
       count(*) FILTER (state = 'fresh') AS only_fresh,
       count(*) FILTER (state = 'same') AS same_bars,
       count(*) FILTER (state = 'changed') AS changed_bars,
       min(bar_time) FILTER (state = 'changed') AS first_changed
FROM (SELECT instrument, timeframe, bar_time,
             CASE WHEN run_id IS NULL THEN 'stored'
                  WHEN line_no IS NULL THEN 'fresh'
                  WHEN prices IS DISTINCT FROM [s.open_px, s.high_px, s.low_px, s.close_px]
                      THEN 'changed'
                  ELSE 'same' END AS state
      FROM stored_bars s
      FULL JOIN (SELECT * FROM deliveries WHERE job = 'initial'
                 QUALIFY row_number() OVER (PARTITION BY instrument, timeframe, bar_time
                                            ORDER BY fetch_order DESC) = 1) f
      USING (instrument, timeframe, bar_time))
GROUP BY 1, 2
