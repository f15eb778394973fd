SELECT instrument, bar_time::DATE AS bar_date, arg_min(open_px, bar_time) AS open_px,
       max(high_px) AS high_px, min(low_px) AS low_px, arg_max(close_px, bar_time) AS close_px,
       count(*) AS hourly_bars
FROM (SELECT * FROM mapped_bars WHERE complete AND timeframe = '1h'
      QUALIFY row_number() OVER (PARTITION BY instrument, date_trunc('second', bar_time)
                                 ORDER BY fetch_order DESC) = 1)
GROUP BY 1, 2
