WITH moments AS (
    SELECT climac, seen_at, lag(seen_at) OVER (PARTITION BY climac ORDER BY seen_at) AS seen_before
    FROM (SELECT DISTINCT climac, seen_at FROM timely WHERE x IS NOT NULL)
),
is_in AS (SELECT climac, area_id, seen_at AS crossed_at FROM timely_sightings),
was_in AS (
    SELECT m.climac, area_id, m.seen_at AS crossed_at
    FROM moments m JOIN timely_sightings s ON m.climac = s.climac AND seen_before = s.seen_at
)
SELECT *, 'enter' AS direction FROM (SELECT * FROM is_in EXCEPT SELECT * FROM was_in)
UNION ALL
SELECT *, 'leave' FROM (SELECT * FROM was_in EXCEPT SELECT * FROM is_in)
