-- Each known zone's offset at each wall time. Around a clock change, the offset from before holds
-- unless only the one from after leads back to that wall time.
SELECT clock_zone, wall_time,
       if(timezone(clock_zone, timezone('UTC', wall_time - later)) = wall_time
          AND timezone(clock_zone, timezone('UTC', wall_time - earlier)) <> wall_time,
          later, earlier) AS zone_offset
FROM (SELECT *, wall_time - INTERVAL 2 DAY AS back, wall_time + INTERVAL 2 DAY AS ahead,
             timezone(clock_zone, timezone('UTC', back)) - back AS earlier,
             timezone(clock_zone, timezone('UTC', ahead)) - ahead AS later
      FROM (SELECT name AS clock_zone, date_trunc('second', bar_time) AS wall_time
            FROM (SELECT clock_zone, bar_time
                  FROM landed_bars JOIN symbol_map USING (vendor, ticker)
                  UNION
                  SELECT clock_zone, bar_time FROM lines JOIN symbol_map USING (vendor, instrument))
            JOIN pg_timezone_names() ON name = clock_zone
            GROUP BY ALL))
