SELECT vendor, fetch_id, bar_pos, run_id, ticker, bar_time,
       CASE WHEN job IS NULL OR job NOT IN ('initial', 'hourly', 'repair') THEN 'unknown_run'
            WHEN NOT EXISTS (SELECT 1 FROM symbol_map WHERE vendor = b.vendor AND ticker = b.ticker)
                THEN 'unknown_ticker'
            WHEN NOT EXISTS (SELECT 1 FROM eligible_bars
                             WHERE vendor = b.vendor AND fetch_id = b.fetch_id)
                THEN 'not_eligible'
            WHEN time_broken THEN 'broken_time'
            WHEN price_broken AND job <> 'initial' THEN 'broken_price'
            WHEN close_px IS NULL AND (job = 'initial' OR job = 'repair' AND vendor = 'framefeed')
                THEN 'no_close'
            ELSE 'fetch_failed' END AS reason
FROM landed_bars b
ANTI JOIN accepted_bars USING (vendor, fetch_id, bar_pos)
LEFT JOIN job_runs USING (run_id)
