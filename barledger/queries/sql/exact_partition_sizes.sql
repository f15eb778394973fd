-- What approx_partition_sizes estimates. Joining the landed tables brings their copies back.
SELECT b.timeframe, strftime(bar_time, '%Y-%m') AS bar_month, count(*) AS landed_bars,
       count(DISTINCT (instrument, date_trunc('second', bar_time))) AS keys,
       count(DISTINCT instrument) AS instruments
FROM mapped_bars b
LEFT JOIN json_payloads p ON p.fetch_id = if(vendor = 'jsonfeed', b.fetch_id, NULL)
LEFT JOIN frame_rows f ON f.fetch_id = if(vendor = 'framefeed', b.fetch_id, NULL)
                      AND row_no = bar_pos
WHERE bar_time IS NOT NULL GROUP BY 1, 2
