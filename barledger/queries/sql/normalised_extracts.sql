SELECT bar_time, open_px, high_px, low_px, close_px, instrument, timeframe, vendor,
       run_id, fetch_id, bar_pos, time_broken, price_broken
FROM mapped_bars
