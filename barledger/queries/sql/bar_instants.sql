-- The mapped bars with their start in UTC.
SELECT b.*, bar_time - coalesce(to_minutes(offset_minutes), zone_offset) AS instant
FROM mapped_bars b
LEFT JOIN zone_offsets z ON z.clock_zone = b.clock_zone
                        AND wall_time = date_trunc('second', bar_time)
