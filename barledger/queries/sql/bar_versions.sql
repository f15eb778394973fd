WITH compared AS (
    SELECT *, (prices, vendor) IS DISTINCT FROM lag((prices, vendor))
              OVER (PARTITION BY instrument, timeframe, bar_time ORDER BY fetch_order) AS starts
    FROM deliveries
), numbered AS (
    SELECT *, count(*) FILTER (starts)
              OVER (PARTITION BY instrument, timeframe, bar_time ORDER BY fetch_order) AS version_no
    FROM compared
)
SELECT bar_time, open_px, high_px, low_px, close_px, instrument, timeframe, vendor, version_no,
       min(run_id) AS from_run_id,
       lead(min(run_id))
           OVER (PARTITION BY instrument, timeframe, bar_time ORDER BY version_no) AS to_run_id,
       count(*) AS deliveries
FROM numbered
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9
