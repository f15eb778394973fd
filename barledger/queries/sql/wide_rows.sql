-- One row per wide frame row and ticker with a price cell.
WITH cells AS (
    SELECT *, unnest(cells, recursive := true), generate_subscripts(cells, 1) AS place,
           ['Open', 'High', 'Low', 'Close', 'open', 'high', 'low', 'close'] AS names
    FROM (SELECT DISTINCT * FROM wide_frames)
), priced AS (
    SELECT *, lower(if(list_contains(names, level0), level0, level1)) AS field,
           if(list_contains(names, level0), level1, level0) AS ticker,
           nullif(amount, 'NaN') AS price
    FROM cells WHERE list_contains(names, level0) OR list_contains(names, level1)
)
SELECT fetch_id, row_no, ticker, run_id, bar_time,
       last(price ORDER BY place) FILTER (field = 'open') AS open_px,
       last(price ORDER BY place) FILTER (field = 'high') AS high_px,
       last(price ORDER BY place) FILTER (field = 'low') AS low_px,
       last(price ORDER BY place) FILTER (field = 'close') AS close_px,
       bool_or(bar_time IS NULL AND coalesce(trim(time_text, ' '), '') <> '') AS time_broken
FROM priced LEFT JOIN readable_times USING (time_text)
WHERE ticker IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
