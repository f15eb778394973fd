-- The values whose quantiles approx_move_quantiles estimates.
SELECT instrument, timeframe, list_sort(list(move)) AS moves
FROM (SELECT *, close_px / lag(close_px)
                OVER (PARTITION BY instrument, timeframe ORDER BY bar_time) AS move
      FROM stored_bars WHERE isfinite(close_px) AND close_px > 0)
WHERE move IS NOT NULL GROUP BY 1, 2
