SELECT run_id, vendor, job, count(outcome) AS fetches,
       count(*) FILTER (outcome = 'unknown_ticker') AS unknown_ticker,
       count(*) FILTER (outcome = 'no_bars') AS no_bars,
       count(*) FILTER (outcome = 'broken_time') AS broken_time,
       count(*) FILTER (outcome = 'broken_price') AS broken_price,
       count(*) FILTER (outcome = 'sound') AS sound
FROM (SELECT run_id, job, unnest(['jsonfeed', 'framefeed']) AS vendor FROM job_runs)
LEFT JOIN (SELECT run_id, vendor,
                  CASE WHEN NOT EXISTS (SELECT 1 FROM symbol_map
                                        WHERE vendor = f.vendor AND ticker = f.ticker)
                           THEN 'unknown_ticker'
                       WHEN bars = 0 THEN 'no_bars'
                       WHEN broken_times > 0 THEN 'broken_time'
                       WHEN broken_bars > 0 THEN 'broken_price'
                       ELSE 'sound' END AS outcome
           FROM fetches f) USING (run_id, vendor)
GROUP BY 1, 2, 3
