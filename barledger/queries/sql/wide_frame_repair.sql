SELECT bar_time, open_px, high_px, low_px, close_px, instrument, '1h' AS timeframe, vendor,
       NOT EXISTS (SELECT 1 FROM lines l WHERE l.instrument = m.instrument AND l.timeframe = '1h'
                                           AND l.bar_time = w.bar_time) AS is_new
FROM (SELECT * FROM wide_rows JOIN job_runs USING (run_id)
      WHERE job = 'repair' AND close_px IS NOT NULL
      QUALIFY NOT bool_or(time_broken) OVER (PARTITION BY fetch_id, ticker ORDER BY row_no)) w
JOIN symbol_map m USING (ticker)
SEMI JOIN hourly_targets USING (instrument)
WHERE vendor = 'framefeed' AND bar_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY instrument, bar_time
                           ORDER BY run_id DESC, fetch_id DESC, row_no DESC) = 1
