SELECT instrument, vendor, timeframe, ticker, count(fetch_id) AS fetches,
       if(count(fetch_id) = 0, 'not_landed', 'failed') AS outcome
FROM fetch_plan
LEFT JOIN (SELECT * FROM fetches JOIN job_runs USING (run_id))
USING (job, vendor, ticker, timeframe)
WHERE job = 'initial'
GROUP BY 1, 2, 3, 4
HAVING count(*) FILTER (broken_times = 0 AND complete_bars > 0
                        AND (json_enabled OR vendor = 'framefeed')) = 0
