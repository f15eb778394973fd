SELECT * EXCLUDE (prices),
       len(list_filter(
           list_zip(prices, [rolled_open, rolled_high, rolled_low, rolled_close]),
           lambda p: isfinite(p[1]) AND isfinite(p[2]) AND abs(p[1] - p[2]) > 0.001 * abs(p[1])
       ))::INT AS mismatches
FROM (SELECT w.instrument, w.bar_time AS week_time, count(*) AS hourly_bars,
             arg_min(h.open_px, h.bar_time) AS rolled_open, max(h.high_px) AS rolled_high,
             min(h.low_px) AS rolled_low, arg_max(h.close_px, h.bar_time) AS rolled_close,
             any_value([w.open_px, w.high_px, w.low_px, w.close_px]) AS prices
      FROM stored_bars w
      JOIN stored_bars h ON h.instrument = w.instrument AND h.bar_time >= w.bar_time
                        AND h.bar_time < w.bar_time + INTERVAL 7 DAY
      WHERE w.timeframe = '1wk' AND h.timeframe = '1h'
      GROUP BY 1, 2)
