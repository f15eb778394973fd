-- Payload bars, frame rows and history lines once each. A broken JSON price is null.
SELECT 'json_payloads' AS origin, 'jsonfeed' AS vendor, '1h' AS timeframe,
       fetch_id, bar_pos, run_id, ticker, landed_at, element ->> '$.datetime' AS time_text,
       prices[1] AS open_px, prices[2] AS high_px, prices[3] AS low_px, prices[4] AS close_px,
       list_count(prices) < 4 AS price_broken
FROM (SELECT *, list_transform(
                 json_extract_string(element, ['$.open', '$.high', '$.low', '$.close']),
                 lambda text: CASE WHEN regexp_full_match(
                     text, '(?i) *[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity|nan) *')
                     THEN try_cast(trim(text) AS DOUBLE) END) AS prices
      FROM payload_elements)
UNION ALL BY NAME
SELECT DISTINCT 'frame_rows' AS origin, 'framefeed' AS vendor, timeframe,
       fetch_id, row_no AS bar_pos, run_id, ticker, landed_at, time_text,
       open_px, high_px, low_px, close_px, false AS price_broken
FROM frame_rows
UNION ALL BY NAME
SELECT 'history_lines' AS origin, * FROM history_lines
