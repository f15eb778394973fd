SELECT bar_time, k.open_px, k.high_px, k.low_px, k.close_px, instrument, timeframe, k.vendor,
       prices IS DISTINCT FROM [f.open_px, f.high_px, f.low_px, f.close_px] AS revised_later
FROM deliveries k JOIN history_rebuild f USING (instrument, timeframe, bar_time)
WHERE landed_at <= TIMESTAMP '2024-10-28 06:00:00'
QUALIFY row_number() OVER (PARTITION BY instrument, timeframe, bar_time
                           ORDER BY fetch_order DESC) = 1
