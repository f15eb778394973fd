-- The raw rows with their times read and NaN as null.
SELECT r.* REPLACE (nullif(open_px, 'NaN') AS open_px, nullif(high_px, 'NaN') AS high_px,
                    nullif(low_px, 'NaN') AS low_px, nullif(close_px, 'NaN') AS close_px),
       bar_time, offset_minutes, part,
       bar_time IS NULL AND coalesce(trim(r.time_text, ' '), '') <> '' AS time_broken,
       [run_id, (vendor = 'framefeed')::INT, fetch_id, bar_pos] AS fetch_order
FROM raw_rows r LEFT JOIN readable_times USING (time_text)
