-- The complete accepted bars, cut to seconds.
SELECT * REPLACE (date_trunc('second', bar_time) AS bar_time),
       [open_px, high_px, low_px, close_px] AS prices
FROM accepted_bars WHERE complete
