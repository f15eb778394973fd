SELECT vendor, ticker, landed_at AS silent_from,
       lead(landed_at) OVER (PARTITION BY vendor, ticker ORDER BY landed_at) AS resumed_at
FROM (SELECT DISTINCT vendor, ticker, landed_at FROM fetches WHERE timeframe = '1h' AND bars > 0)
QUALIFY coalesce(resumed_at, (SELECT max(landed_at) FROM fetches)) > silent_from + INTERVAL 24 HOUR
