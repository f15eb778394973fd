-- The values whose quantiles approx_bar_age estimates.
SELECT job, vendor,
       list_sort(list(floor(date_diff('microsecond', instant, landed_at) / 1e6)::BIGINT)) AS ages
FROM bar_instants JOIN job_runs USING (run_id)
WHERE timeframe = '1h' AND instant IS NOT NULL GROUP BY 1, 2
