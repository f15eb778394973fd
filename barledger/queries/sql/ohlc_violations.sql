SELECT *
FROM (SELECT line_no, unnest([
                 if(isinf(open_px) OR isinf(high_px) OR isinf(low_px) OR isinf(close_px),
                    'not_finite', NULL),
                 if(least(open_px, high_px, low_px, close_px) <= 0, 'not_positive', NULL),
                 if(high_px < low_px, 'high_below_low', NULL),
                 if(open_px NOT BETWEEN low_px AND high_px, 'open_outside', NULL),
                 if(close_px NOT BETWEEN low_px AND high_px, 'close_outside', NULL)]) AS violation,
             instrument, timeframe
      FROM lines)
WHERE violation IS NOT NULL
