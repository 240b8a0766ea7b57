WITH chosen AS (SELECT 1 AS run, [101, 102, 103, 104, 105, 107] AS area_ids, * FROM usable),
presence AS ({{presence}}),
hops AS (
    SELECT (row_number() OVER (ORDER BY id))::INT AS hop, id AS from_area,
        lead(id) OVER (ORDER BY id) AS to_area
    FROM area WHERE id IN (101, 102, 103, 104, 105, 107)
)
SELECT *, (SELECT count(*) FROM presence WHERE follows OR failed_hop > hop) AS n_devices
FROM hops WHERE to_area IS NOT NULL
