WITH distances AS (
    SELECT ping_id, area_id, x2 - x1 AS dx, y2 - y1 AS dy,
        if(dx = 0 AND dy = 0, 0,
            least(1, greatest(0, ((x - x1) * dx + (y - y1) * dy) / (dx * dx + dy * dy)))) AS along,
        sqrt(pow(x - x1 - along * dx, 2) + pow(y - y1 - along * dy, 2)) AS distance
    FROM (SELECT * FROM points ANTI JOIN matches USING (ping_id) WHERE x IS NOT NULL), edges
),
by_area AS (
    SELECT ping_id, area_id, min(distance) AS nearest FROM distances GROUP BY ping_id, area_id
    QUALIFY nearest <= min(nearest) OVER (PARTITION BY ping_id) + 1e-6
)
SELECT ping_id, min(area_id) AS area_id, if(min(nearest) < 1e-6, 0, min(nearest)) AS metres
FROM by_area GROUP BY ping_id
