SELECT bar_time, open_px, high_px, low_px, close_px, instrument, timeframe, vendor
FROM (SELECT * FROM lines WHERE NOT time_broken
      UNION ALL BY NAME
      SELECT * FROM accepted_bars WHERE job = 'repair')
QUALIFY row_number() OVER (PARTITION BY instrument, timeframe, bar_time
                           ORDER BY fetch_order DESC NULLS LAST, line_no DESC) = 1
