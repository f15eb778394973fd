SELECT instrument, w.bar_time, vendor, w.close_px, fetch_id,
       date_diff('second', date_trunc('second', instant), date_trunc('second', w.landed_at))
           AS seconds_seen
FROM (SELECT * FROM deliveries WHERE timeframe = '1h'
      QUALIFY row_number() OVER (PARTITION BY instrument, bar_time ORDER BY fetch_order DESC) = 1) w
JOIN bar_instants USING (vendor, fetch_id, bar_pos, instrument)
WHERE w.landed_at < date_trunc('second', instant) + INTERVAL 1 HOUR
