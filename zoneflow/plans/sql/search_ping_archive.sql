WITH spot_hits AS (
    WITH spots AS (SELECT x, y FROM usable),
    edges(area_id, x1, y1, x2, y2) AS (
        VALUES (0, 190, 150, 240, 150), (0, 240, 150, 230, 180), (0, 230, 180, 190, 180),
            (0, 190, 180, 190, 150)
    )
    {{hits}}
)
SELECT 1 AS search_no, ping_id, climac, seen_at, x, y FROM sightings WHERE area_id = 104
UNION ALL
SELECT 2, ping_id, climac, seen_at, x, y FROM usable
WHERE seen_at BETWEEN '2024-03-15 07:00:00' AND '2024-03-15 08:00:00'
UNION ALL
SELECT 3, ping_id, climac, seen_at, x, y FROM usable JOIN spot_hits USING (x, y)
WHERE seen_at BETWEEN '2024-03-04 06:00:00' AND '2024-03-15 18:00:00'
