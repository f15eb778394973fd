WITH held AS (
    SELECT DISTINCT instrument, timeframe, date_trunc('second', bar_time) AS bar_time
    FROM lines WHERE complete
), firsts AS (
    SELECT min(run_id) AS run_id
    FROM deliveries ANTI JOIN held USING (instrument, timeframe, bar_time)
    WHERE job = 'hourly' GROUP BY instrument, timeframe, bar_time
)
SELECT *, ((SELECT count(*) FROM held) + sum(new_keys) OVER (ORDER BY run_id))::BIGINT AS total_rows
FROM (SELECT run_id,
             (SELECT count(*) FROM accepted_bars WHERE run_id = r.run_id) AS delta_rows,
             (SELECT count(*) FROM deliveries WHERE run_id = r.run_id) AS valid_rows,
             (SELECT count(*) FROM firsts WHERE run_id = r.run_id) AS new_keys
      FROM job_runs r WHERE job = 'hourly')
