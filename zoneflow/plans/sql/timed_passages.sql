WITH pairs AS (
    SELECT climac, a.area_id AS from_area, b.area_id AS to_area, a.seen_at AS left_at,
        b.seen_at AS arrived_at, b.time - a.time AS seconds
    FROM sightings a JOIN sightings b USING (climac)
    WHERE a.area_id IN (102, 202, 302) AND b.area_id = a.area_id + 3
        AND b.time - a.time BETWEEN 1 AND 3600
)
SELECT DISTINCT * FROM pairs
WHERE NOT EXISTS (
    SELECT * FROM sightings
    WHERE sightings.climac = pairs.climac AND area_id IN (102, 105, 202, 205, 302, 305)
        AND area_id // 100 = from_area // 100 AND seen_at > left_at AND seen_at < arrived_at
)
