SELECT row_number() OVER (ORDER BY instrument NULLS LAST, timeframe NULLS LAST,
                                   time_text NULLS LAST, line_no) AS file_line,
       * EXCLUDE (line_no)
FROM (SELECT line_no, strftime(bar_time, '%Y-%m-%d %H:%M:%S') AS time_text,
             open_px, high_px, low_px, close_px, nullif(instrument, '') AS instrument,
             nullif(timeframe, '') AS timeframe, nullif(vendor, '') AS vendor
      FROM lines)
