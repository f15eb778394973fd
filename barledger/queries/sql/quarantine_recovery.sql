SELECT bar_time, open_px, high_px, low_px, close_px, instrument, timeframe, vendor, run_id, fetch_id
FROM (SELECT * REPLACE (date_trunc('second', bar_time) AS bar_time)
      FROM eligible_bars WHERE complete)
SEMI JOIN (SELECT * FROM bar_quarantine WHERE reason = 'fetch_failed')
    USING (vendor, fetch_id, bar_pos)
ANTI JOIN history_rebuild USING (instrument, timeframe, bar_time)
QUALIFY row_number() OVER (PARTITION BY instrument, timeframe, bar_time
                           ORDER BY fetch_order DESC) = 1
