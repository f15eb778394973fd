SELECT line_no, problem, NULL::BIGINT AS winner_line_no
FROM (SELECT line_no, unnest([
                 if(bar_time IS NULL, if(time_broken, 'broken_time', 'missing_time'), NULL),
                 if(bar_time <> date_trunc('second', bar_time), 'fractional_time', NULL),
                 if(instrument IS NULL OR timeframe IS NULL, 'no_series', NULL),
                 if(open_px IS NULL, 'missing_open', NULL),
                 if(close_px IS NULL, 'missing_close', NULL)]) AS problem
      FROM lines)
WHERE problem IS NOT NULL
UNION ALL
SELECT line_no, 'superseded',
       max(line_no)
           OVER (PARTITION BY instrument, timeframe, date_trunc('second', bar_time)) AS winner
FROM lines WHERE complete QUALIFY line_no < winner
