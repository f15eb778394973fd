-- The mapped bars that their run's job wants.
SELECT b.*, job
FROM mapped_bars b JOIN job_runs USING (run_id)
WHERE job IN ('initial', 'hourly', 'repair')
  AND (vendor = 'jsonfeed' AND (json_enabled OR job = 'repair')
       OR vendor = 'framefeed' AND timeframe = '1wk' AND job = 'initial'
       OR vendor = 'framefeed' AND timeframe = '1h'
          AND instrument IN (SELECT instrument FROM hourly_targets))
