SELECT b.*, strftime(bar_time, '%Y-%m') AS bar_month,
       CASE WHEN r.key IS NULL THEN 'kept' WHEN h.key IS NULL THEN 'added' ELSE 'replaced' END
           AS row_state,
       p.part IS NOT NULL AS rewritten
FROM backfill_repair b
LEFT JOIN (SELECT DISTINCT to_json((instrument, timeframe, bar_time)) AS key
           FROM accepted_bars WHERE job = 'repair') r
       ON r.key = to_json((instrument, timeframe, bar_time))
LEFT JOIN (SELECT DISTINCT to_json((instrument, timeframe, bar_time)) AS key
           FROM lines WHERE NOT time_broken) h
       ON h.key = r.key
LEFT JOIN (SELECT DISTINCT to_json((timeframe, strftime(bar_time, '%Y-%m'))) AS part
           FROM accepted_bars WHERE job = 'repair') p
       ON p.part = to_json((timeframe, strftime(bar_time, '%Y-%m')))
