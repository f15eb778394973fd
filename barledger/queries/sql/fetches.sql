-- Every fetch once, with what its bars amount to.
SELECT vendor, fetch_id, f.run_id, f.ticker, f.timeframe, f.landed_at, count(bar_pos) AS bars,
       count(*) FILTER (complete) AS complete_bars,
       count(*) FILTER (time_broken) AS broken_times,
       count(*) FILTER (time_broken OR price_broken) AS broken_bars
FROM (SELECT 'jsonfeed' AS vendor, fetch_id, run_id, ticker, '1h' AS timeframe, landed_at
      FROM json_payloads
      UNION
      SELECT 'framefeed', fetch_id, run_id, ticker, timeframe, landed_at FROM frame_rows) f
LEFT JOIN landed_bars USING (vendor, fetch_id)
GROUP BY ALL
