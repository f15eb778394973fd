SELECT *, ceil(epoch(TIMESTAMP '2024-10-24 18:00:00' - last_time) / 3600)::BIGINT AS hours_behind,
       CASE WHEN hours_behind <= 24 THEN 'hourly'
            WHEN hours_behind <= if(vendor = 'jsonfeed', 100, 168) THEN 'repair'
            ELSE 'initial' END AS needed_job
FROM (SELECT instrument, vendor,
             (SELECT max(bar_time) FROM stored_bars s
              WHERE s.instrument = p.instrument AND s.timeframe = '1h'
                AND bar_time <= TIMESTAMP '2024-10-24 18:00:00') AS last_time
      FROM fetch_plan p WHERE job = 'hourly')
