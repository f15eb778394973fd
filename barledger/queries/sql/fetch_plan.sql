SELECT unnest(['initial', 'hourly', 'repair']) AS job,
       instrument, vendor, '1h' AS timeframe, ticker,
       unnest([5000, 24, 100]) AS bar_count, NULL::VARCHAR AS lookback
FROM symbol_map WHERE vendor = 'jsonfeed'
UNION ALL
SELECT 'initial', instrument, vendor, '1wk', ticker, NULL, '5y'
FROM symbol_map WHERE vendor = 'framefeed'
UNION ALL
SELECT unnest(['initial', 'hourly', 'repair']), instrument, vendor, '1h', ticker,
       NULL, unnest(['730d', '1d', '7d'])
FROM symbol_map SEMI JOIN hourly_targets USING (instrument) WHERE vendor = 'framefeed'
