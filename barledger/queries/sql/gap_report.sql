SELECT instrument, gap_start, gap_end, count(*) AS missing_hours,
       count(*) FILTER (isodow(gap_hour) <= 5) AS weekday_hours
FROM gap_hours GROUP BY ALL
