-- Each landed bar once per mapped instrument.
SELECT * FROM landed_bars JOIN symbol_map USING (vendor, ticker)
