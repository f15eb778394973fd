SELECT bar_time, a.open_px, a.high_px, a.low_px, a.close_px, instrument, timeframe, a.vendor,
       if(a.run_id IS NULL, 'delete', 'restore') AS undo_action,
       b.run_id AS withdrawn_run_id, a.run_id AS restored_run_id
FROM history_rebuild b
LEFT JOIN (SELECT * FROM deliveries WHERE job <> 'repair'
           QUALIFY row_number() OVER (PARTITION BY instrument, timeframe, bar_time
                                      ORDER BY fetch_order DESC) = 1) a
USING (instrument, timeframe, bar_time)
WHERE b.run_id IN (SELECT run_id FROM job_runs WHERE job = 'repair')
