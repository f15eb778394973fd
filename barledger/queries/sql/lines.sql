-- The history lines with their times read.
SELECT line_no, bar_time, open_px, high_px, low_px, close_px, instrument, timeframe, vendor,
       time_broken, offset_minutes,
       bar_time IS NOT NULL AND open_px IS NOT NULL AND close_px IS NOT NULL AS complete
FROM read_rows WHERE origin = 'history_lines'
