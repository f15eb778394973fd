WITH rates AS (
    SELECT utc_time, unnest([base, counter]) AS source, unnest([counter, base]) AS target,
           unnest([close_px, 1 / close_px]) AS rate
    FROM (SELECT * FROM history_to_utc JOIN currency_pairs USING (instrument)
          WHERE timeframe = '1h' AND vendor = 'jsonfeed' AND isfinite(close_px) AND close_px > 0
          QUALIFY row_number() OVER (PARTITION BY least(base, counter), greatest(base, counter),
                                                  utc_time ORDER BY instrument, bar_time) = 1)
)
SELECT currency_a, currency_b, currency_c, count(*) AS instants,
       count(*) FILTER (product NOT BETWEEN 0.999 AND 1.001) AS breaks,
       min(product) AS min_loop, max(product) AS max_loop
FROM (SELECT ab.source AS currency_a, bc.source AS currency_b, ca.source AS currency_c,
             ab.rate * bc.rate * ca.rate AS product
      FROM rates ab
      JOIN rates bc ON bc.utc_time = ab.utc_time AND bc.source = ab.target
      JOIN rates ca ON ca.utc_time = ab.utc_time AND ca.source = bc.target AND ca.target = ab.source
      WHERE ab.source < ab.target AND bc.source < bc.target)
GROUP BY 1, 2, 3
