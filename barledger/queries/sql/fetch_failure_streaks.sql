SELECT ticker, first(fetch_id ORDER BY run_id, fetch_id) AS first_fetch_id,
       min(run_id) AS first_run_id, max(run_id) AS last_run_id, count(*) AS failures,
       last(next_run_id ORDER BY run_id, fetch_id) AS recovered_run_id
FROM (SELECT *, count(*) FILTER (len(elements) > 0) OVER in_order AS successes,
             lead(run_id) OVER in_order AS next_run_id
      FROM payloads WINDOW in_order AS (PARTITION BY ticker ORDER BY run_id, fetch_id))
WHERE coalesce(len(elements), 0) = 0
GROUP BY ticker, successes HAVING count(*) >= 2
