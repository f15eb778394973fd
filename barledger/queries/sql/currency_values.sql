WITH RECURSIVE steps AS (
    SELECT unnest([base, counter]) AS currency, unnest([counter, base]) AS via,
           unnest([close_px, 1 / close_px]) AS worth
    FROM (SELECT * FROM stored_bars JOIN currency_pairs USING (instrument)
          WHERE timeframe = '1h' AND isfinite(close_px) AND close_px > 0
          QUALIFY row_number() OVER (PARTITION BY least(base, counter), greatest(base, counter)
                                     ORDER BY instrument, bar_time DESC) = 1)
), anchor AS (
    SELECT currency FROM steps GROUP BY 1 ORDER BY count(*) DESC, currency LIMIT 1
), walks AS (
    SELECT currency, 0 AS hops FROM anchor
    UNION
    SELECT s.currency, hops + 1 FROM walks w JOIN steps s ON s.via = w.currency
    WHERE hops < (SELECT count(DISTINCT currency) FROM steps)
), distances AS (
    SELECT currency, min(hops) AS hops FROM walks GROUP BY 1
), nearer AS (
    SELECT s.currency, min(via) AS via, arg_min(worth, via) AS worth
    FROM steps s JOIN distances d USING (currency)
    JOIN distances n ON n.currency = s.via AND n.hops = d.hops - 1
    GROUP BY 1
), valued AS (
    SELECT currency, 0 AS hops, NULL::VARCHAR AS via, 1::DOUBLE AS anchor_value FROM anchor
    UNION ALL
    SELECT n.currency, hops + 1, n.via, worth * anchor_value
    FROM valued v JOIN nearer n ON n.via = v.currency
)
SELECT currency, (SELECT currency FROM anchor) AS anchor, hops, via, anchor_value
FROM (SELECT DISTINCT currency FROM steps) LEFT JOIN valued USING (currency)
