-- A delta always names its series, so keys with a null part never change.
SELECT a.*, if(b.line_no IS NULL, 'insert', 'update') AS change_type,
       b.close_px AS old_close_px, b.vendor AS old_vendor
FROM hourly_update a LEFT JOIN stored_bars b USING (instrument, timeframe, bar_time)
WHERE instrument IS NOT NULL AND timeframe IS NOT NULL
  AND (a.open_px, a.high_px, a.low_px, a.close_px, a.vendor)
      IS DISTINCT FROM (b.open_px, b.high_px, b.low_px, b.close_px, b.vendor)
