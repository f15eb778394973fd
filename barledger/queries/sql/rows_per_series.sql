SELECT job, vendor, instrument, timeframe, count(DISTINCT fetch_id) AS fetches, count(*) AS bars,
       count(DISTINCT bar_time) AS distinct_times,
       min(bar_time) AS first_time, max(bar_time) AS last_time
FROM accepted_bars GROUP BY ALL
