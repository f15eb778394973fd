-- One row per element of a payload's values array.
SELECT fetch_id, run_id, ticker, landed_at,
       unnest(elements) AS element, (generate_subscripts(elements, 1) - 1)::INT AS bar_pos
FROM payloads
