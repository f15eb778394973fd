-- Both vendors' landed bars, copies once.
SELECT * EXCLUDE (line_no, instrument, part),
       bar_time IS NOT NULL AND open_px IS NOT NULL AND close_px IS NOT NULL AS complete
FROM read_rows WHERE origin <> 'history_lines'
