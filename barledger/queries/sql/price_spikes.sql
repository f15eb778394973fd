SELECT instrument, bar_time, close_px, median(close_px) OVER around AS median_px,
       close_px / median_px AS ratio
FROM stored_bars
WHERE timeframe = '1h' AND isfinite(close_px) AND close_px > 0
WINDOW around AS (PARTITION BY instrument ORDER BY bar_time
                  ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING EXCLUDE CURRENT ROW)
QUALIFY count(close_px) OVER around >= 4 AND ratio NOT BETWEEN 0.95 AND 1.05
