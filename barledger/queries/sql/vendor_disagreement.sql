SELECT instrument, date_trunc('second', instant) AS utc_time,
       arg_max(close_px, fetch_order) FILTER (vendor = 'jsonfeed') AS json_close,
       arg_max(close_px, fetch_order) FILTER (vendor = 'framefeed') AS frame_close,
       json_close / frame_close AS ratio
FROM bar_instants
WHERE timeframe = '1h' AND instant IS NOT NULL AND isfinite(close_px) AND close_px > 0
GROUP BY 1, 2 HAVING ratio NOT BETWEEN 0.9999 AND 1.0001
