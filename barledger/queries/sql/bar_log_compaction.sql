SELECT bar_time, open_px, high_px, low_px, close_px, instrument, timeframe, vendor,
       run_id, job, fetch_id, bar_pos, landed_at
FROM (SELECT *, landed_at <= TIMESTAMP '2024-11-02' AS is_old FROM accepted_bars)
WHERE complete OR NOT is_old
QUALIFY NOT is_old
     OR row_number() OVER (PARTITION BY is_old, instrument, timeframe, date_trunc('second', bar_time)
                           ORDER BY fetch_order DESC) = 1
