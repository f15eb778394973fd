SELECT bar_time, open_px, high_px, low_px, close_px, instrument, timeframe, vendor, m.clock_zone,
       bar_time - coalesce(to_minutes(offset_minutes), zone_offset) AS utc_time
FROM stored_bars
LEFT JOIN symbol_map m USING (instrument, vendor)
LEFT JOIN zone_offsets z ON z.clock_zone = m.clock_zone AND wall_time = bar_time
