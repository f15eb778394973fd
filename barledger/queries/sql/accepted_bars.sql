-- The eligible bars that survive their job's failure rule.
SELECT * FROM eligible_bars
WHERE job = 'initial'
QUALIFY NOT bool_or(time_broken) OVER (PARTITION BY vendor, fetch_id) AND close_px IS NOT NULL
UNION ALL
SELECT * FROM eligible_bars
WHERE job = 'hourly' OR job = 'repair' AND (vendor = 'jsonfeed' OR close_px IS NOT NULL)
QUALIFY NOT bool_or(time_broken OR price_broken)
            OVER (PARTITION BY vendor, fetch_id ORDER BY bar_pos)
