WITH closes AS (
    SELECT instrument, vendor, date_trunc('second', bar_time) AS wall_time,
           arg_max(close_px, fetch_order) AS close_px
    FROM mapped_bars WHERE timeframe = '1h' AND isfinite(close_px) AND close_px > 0
    GROUP BY 1, 2, 3
), shifts AS (
    SELECT j.instrument, shift, count(*) AS matches
    FROM (SELECT *, unnest(generate_series(-14, 14)) AS shift
          FROM closes WHERE vendor = 'jsonfeed') j
    JOIN closes f ON f.instrument = j.instrument AND f.wall_time = j.wall_time + to_hours(shift)
    WHERE f.vendor = 'framefeed' AND abs(j.close_px - f.close_px) <= 0.000001 * f.close_px
    GROUP BY 1, 2
)
SELECT instrument, first(shift ORDER BY matches DESC, abs(shift), shift)::INT AS shift_hours,
       max(matches) AS best_matches,
       coalesce(max(matches) FILTER (shift = 0), 0) AS unshifted_matches
FROM shifts GROUP BY 1
