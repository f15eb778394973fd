SELECT bar_time, open_px, high_px, low_px, close_px, instrument, timeframe, vendor,
       run_id, job, fetch_id, bar_pos, landed_at
FROM accepted_bars
