SELECT bar_time, open_px, high_px, low_px, close_px, instrument, timeframe, vendor
FROM stored_bars
WHERE bar_time <= TIMESTAMP '2024-10-23 12:00:00'
  AND (timeframe = '1h' AND bar_time > TIMESTAMP '2024-10-16 12:00:00'
       OR timeframe = '1wk' AND bar_time > TIMESTAMP '2019-10-23 12:00:00')
