WITH spots AS (
    SELECT climac, seen_at, fixes.x AS raw_x, fixes.y AS raw_y,
        quantile_disc(fixes.x, 0.5) OVER around AS x, quantile_disc(fixes.y, 0.5) OVER around AS y
    FROM fixes
    WINDOW around AS (PARTITION BY climac ORDER BY time RANGE BETWEEN 60 PRECEDING AND 60 FOLLOWING)
),
moved AS (SELECT * FROM spots JOIN ({{hits}}) USING (x, y))
SELECT climac, moved.area_id, count(*) AS n_fixes, {{stay}},
    count(*) FILTER (unmoved.area_id IS NULL) AS n_changed
FROM moved LEFT JOIN ping_hits unmoved
    ON raw_x = unmoved.x AND raw_y = unmoved.y AND moved.area_id = unmoved.area_id
GROUP BY climac, moved.area_id
