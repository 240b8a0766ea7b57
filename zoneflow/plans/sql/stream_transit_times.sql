SELECT climac, a.area_id - 2 AS from_area, a.area_id AS to_area, min(b.seen_at) AS started_at,
    a.seen_at AS arrived_at, max(a.time - b.time) AS seconds
FROM timely_sightings a JOIN timely_sightings b USING (climac)
WHERE a.area_id IN (105, 205, 305) AND b.area_id % 100 IN (3, 5)
    AND a.area_id // 100 = b.area_id // 100 AND a.time - b.time BETWEEN 1 AND 3600
GROUP BY climac, a.area_id, a.seen_at HAVING bool_and(b.area_id != a.area_id)
