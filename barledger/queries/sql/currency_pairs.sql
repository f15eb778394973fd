-- The instruments whose jsonfeed ticker names two currencies.
SELECT instrument, split_part(ticker, '/', 1) AS base, split_part(ticker, '/', 2) AS counter
FROM symbol_map
WHERE vendor = 'jsonfeed' AND regexp_full_match(ticker, '[^/]+/[^/]+') AND base <> counter
