WITH weekly AS (
    SELECT * FROM stored_bars WHERE timeframe = '1wk'
), derived AS (
    SELECT date_trunc('week', h.bar_time)::TIMESTAMP AS bar_time,
           arg_min(open_px, h.bar_time) AS open_px, max(high_px) AS high_px, min(low_px) AS low_px,
           arg_max(close_px, h.bar_time) AS close_px,
           instrument, '1wk' AS timeframe, 'derived' AS vendor, count(*) AS hourly_bars
    FROM stored_bars h
    WHERE h.timeframe = '1h'
      AND NOT EXISTS (SELECT 1 FROM weekly w
                      WHERE w.instrument = h.instrument
                        AND date_trunc('week', w.bar_time) > h.bar_time)
    GROUP BY 1, instrument
)
SELECT * FROM derived
UNION ALL
SELECT bar_time, open_px, high_px, low_px, close_px, instrument, timeframe, vendor, NULL
FROM weekly w
ANTI JOIN derived d ON d.instrument = w.instrument AND d.bar_time = date_trunc('week', w.bar_time)
