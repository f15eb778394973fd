SELECT bar_time, open_px, high_px, low_px, close_px, instrument, timeframe, vendor,
       row_number() OVER (PARTITION BY instrument, timeframe ORDER BY bar_time DESC) AS recency
FROM stored_bars QUALIFY recency <= 100
