SELECT date_trunc('second', bar_time) AS bar_time, open_px, high_px, low_px, close_px,
       instrument, timeframe, vendor, run_id
FROM mapped_bars WHERE complete
QUALIFY row_number() OVER (PARTITION BY instrument, timeframe
                           ORDER BY date_trunc('second', bar_time) DESC, fetch_order DESC) = 1
