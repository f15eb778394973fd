SELECT instrument, timeframe, wall_time AS bar_time, count(DISTINCT offset_minutes) AS instants,
       min(wall_time - to_minutes(offset_minutes)) AS first_utc,
       max(wall_time - to_minutes(offset_minutes)) AS last_utc
FROM (SELECT *, date_trunc('second', bar_time) AS wall_time
      FROM mapped_bars WHERE vendor = 'framefeed')
GROUP BY 1, 2, 3 HAVING instants > 1
