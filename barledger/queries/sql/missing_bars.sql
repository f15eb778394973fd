WITH hourly AS (SELECT instrument, bar_time FROM stored_bars WHERE timeframe = '1h')
SELECT instrument, bar_time, count(*)::INT AS evidence,
       count(*) OVER (PARTITION BY bar_time) - 1 AS peers_missing
FROM (SELECT instrument, unnest([bar_time - INTERVAL 7 DAY, bar_time + INTERVAL 7 DAY]) AS bar_time
      FROM hourly)
ANTI JOIN hourly USING (instrument, bar_time)
JOIN (SELECT instrument, min(bar_time) AS first_time, max(bar_time) AS last_time
      FROM hourly GROUP BY 1) USING (instrument)
WHERE bar_time > first_time AND bar_time < last_time
GROUP BY 1, 2
