SELECT vendor, date_trunc('hour', landed_at) AS window_start, count(*) AS fetches,
       count(*) FILTER (f.bars = 0) AS empty_fetches,
       count(*) FILTER (landed_at > started_at + INTERVAL 1 HOUR) AS late_fetches,
       sum(f.bars)::BIGINT AS bars, sum(f.broken_bars)::BIGINT AS broken_bars
FROM fetches f LEFT JOIN job_runs USING (run_id)
GROUP BY 1, 2
