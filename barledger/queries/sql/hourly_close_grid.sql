WITH hourly AS (SELECT * FROM stored_bars WHERE timeframe = '1h')
SELECT g.instrument, grid_time, close_px, bar_time AS source_time, bar_time < grid_time AS is_filled
FROM (SELECT instrument,
             unnest(generate_series(date_trunc('hour', min(bar_time)),
                                    max(bar_time), INTERVAL 1 HOUR))
                 AS grid_time
      FROM hourly GROUP BY instrument) g
ASOF JOIN hourly h ON h.instrument = g.instrument AND grid_time + INTERVAL 1 HOUR > bar_time
