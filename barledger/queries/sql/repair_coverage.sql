WITH offered AS (
    SELECT DISTINCT instrument, date_trunc('second', bar_time) AS bar_time
    FROM mapped_bars JOIN job_runs USING (run_id)
    WHERE job = 'repair' AND timeframe = '1h' AND complete
)
SELECT instrument, gap_start, gap_end, missing_hours,
       (SELECT count(*) FROM offered o WHERE o.instrument = g.instrument
                                         AND bar_time > gap_start AND bar_time < gap_end)
           AS recovered_times,
       (SELECT count(*) FROM gap_hours h
        ANTI JOIN offered o ON o.instrument = h.instrument AND bar_time = gap_hour
        WHERE h.instrument = g.instrument AND h.gap_start = g.gap_start) AS hours_left
FROM gap_report g
