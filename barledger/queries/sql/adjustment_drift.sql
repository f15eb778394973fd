SELECT instrument, count(*) AS shared_bars, median(repair_px / close_px) AS median_ratio,
       median_ratio NOT BETWEEN 0.999 AND 1.001 AS shifted
FROM stored_bars
JOIN (SELECT instrument, timeframe, vendor, date_trunc('second', bar_time) AS bar_time,
             arg_max(close_px, fetch_order) AS repair_px
      FROM mapped_bars JOIN job_runs USING (run_id)
      WHERE job = 'repair' AND isfinite(close_px) AND close_px > 0
      GROUP BY 1, 2, 3, 4) USING (instrument, timeframe, vendor, bar_time)
WHERE timeframe = '1h' AND vendor = 'framefeed' AND isfinite(close_px) AND close_px > 0
GROUP BY 1
