SELECT timeframe, strftime(bar_time, '%Y-%m') AS bar_month,
       count(*) FILTER (held) AS rows_before, count(*) AS rows_after,
       count(*) FILTER (held AND offered) AS replaced, bool_or(offered) AS rewritten
FROM (SELECT instrument, timeframe, date_trunc('second', bar_time) AS bar_time,
             bool_or(line_no IS NOT NULL) AS held, bool_or(run_id IS NOT NULL) AS offered
      FROM (SELECT * FROM lines WHERE complete
            UNION ALL BY NAME
            SELECT * FROM deliveries WHERE job = 'hourly')
      GROUP BY 1, 2, 3)
GROUP BY 1, 2
