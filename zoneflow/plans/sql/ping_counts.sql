WITH in_range AS (
    SELECT * FROM points
    WHERE time BETWEEN epoch(TIMESTAMP '2024-03-04 06:00:00')
        AND epoch(TIMESTAMP '2024-03-17 18:00:00')
)
SELECT (row_number() OVER (ORDER BY id))::INT AS slot, id AS area_id,
    (SELECT count(*) FROM in_range JOIN ping_hits USING (x, y) WHERE ping_hits.area_id = id)
        AS n_pings
FROM area WHERE id IN (102, 103, 105, 110, 905)
UNION ALL
SELECT 0, NULL, count(*) FROM in_range
