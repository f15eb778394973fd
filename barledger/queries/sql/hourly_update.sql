SELECT bar_time, open_px, high_px, low_px, close_px, instrument, timeframe, vendor
FROM (SELECT * REPLACE (date_trunc('second', bar_time) AS bar_time) FROM lines WHERE complete
      UNION ALL BY NAME
      SELECT * FROM deliveries WHERE job = 'hourly')
QUALIFY row_number() OVER (PARTITION BY instrument, timeframe, bar_time
                           ORDER BY fetch_order DESC NULLS LAST, line_no DESC) = 1
