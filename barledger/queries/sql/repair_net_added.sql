SELECT instrument, timeframe,
       count(*) FILTER (kind = 'history') AS history_rows,
       count(*) FILTER (kind = 'recovered') AS recovered_rows,
       count(*) FILTER (kind = 'final') AS final_rows,
       final_rows - history_rows AS net_added
FROM (SELECT instrument, timeframe, 'history' AS kind FROM lines WHERE NOT time_broken
      UNION ALL SELECT instrument, timeframe, 'recovered' FROM accepted_bars WHERE job = 'repair'
      UNION ALL SELECT instrument, timeframe, 'final' FROM backfill_repair)
GROUP BY 1, 2
