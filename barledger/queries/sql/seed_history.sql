SELECT bar_time, open_px, high_px, low_px, close_px, instrument, timeframe, vendor
FROM accepted_bars WHERE job = 'initial' AND complete
