WITH RECURSIVE marks AS (
    SELECT * FROM stored_bars WHERE timeframe = '1h' AND open_px <> close_px
), links AS (
    SELECT a.instrument, b.instrument AS twin
    FROM marks a JOIN marks b USING (bar_time, open_px, close_px)
    WHERE a.instrument <> b.instrument
    GROUP BY 1, 2 HAVING count(*) >= 10
), reached AS (
    SELECT instrument, instrument AS member FROM links
    UNION
    SELECT r.instrument, twin FROM reached r JOIN links l ON l.instrument = member
)
SELECT instrument, min(member) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM links l WHERE l.instrument = r.instrument) AS direct_twins
FROM reached r GROUP BY 1
