SELECT * EXCLUDE (new_px)
FROM (SELECT instrument, timeframe, bar_time,
             unnest(['open', 'high', 'low', 'close']) AS price_field,
             unnest([b.open_px, b.high_px, b.low_px, b.close_px]) AS lost_px,
             unnest([a.open_px, a.high_px, a.low_px, a.close_px]) AS new_px,
             a.vendor AS new_vendor
      FROM backfill_repair a
      JOIN (SELECT * FROM lines
            QUALIFY line_no = max(line_no) OVER (PARTITION BY instrument, timeframe, bar_time)) b
      USING (instrument, timeframe, bar_time))
WHERE lost_px IS NOT NULL AND new_px IS NULL
