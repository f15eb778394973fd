SELECT 'unmapped_ticker' AS finding, vendor, ticker AS subject, count(*) AS occurrences
FROM fetches ANTI JOIN symbol_map USING (vendor, ticker) GROUP BY vendor, ticker
UNION ALL
SELECT 'never_fetched', vendor, ticker, count(*)
FROM symbol_map ANTI JOIN fetches USING (vendor, ticker) GROUP BY vendor, ticker
UNION ALL
SELECT 'shared_ticker', vendor, ticker, count(*)
FROM symbol_map GROUP BY vendor, ticker HAVING count(*) > 1
UNION ALL
SELECT 'unknown_target', NULL, instrument, count(*)
FROM hourly_targets
WHERE instrument NOT IN (SELECT instrument FROM symbol_map WHERE vendor = 'framefeed')
GROUP BY instrument
UNION ALL
SELECT 'orphan_history', NULL, instrument, count(*)
FROM history_lines ANTI JOIN symbol_map USING (instrument)
WHERE instrument IS NOT NULL GROUP BY instrument
