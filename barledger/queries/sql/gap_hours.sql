-- Every hour of every gap between consecutive hourly bars.
SELECT *, unnest(range(gap_start + INTERVAL 1 HOUR, gap_end, INTERVAL 1 HOUR)) AS gap_hour
FROM (SELECT instrument, bar_time AS gap_start,
             lead(bar_time) OVER (PARTITION BY instrument ORDER BY bar_time) AS gap_end
      FROM stored_bars WHERE timeframe = '1h')
