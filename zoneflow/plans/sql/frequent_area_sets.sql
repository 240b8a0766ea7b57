WITH RECURSIVE everyone AS (SELECT count(DISTINCT climac) AS n FROM stays),
visitors AS (
    SELECT area_id, list(climac) AS devices, count(*) / n AS share, n
    FROM stays, everyone GROUP BY area_id, n HAVING count(*) >= 10 AND 100 * count(*) >= n
),
area_sets AS (
    SELECT [area_id] AS ids, devices, share AS expected FROM visitors
    UNION ALL
    SELECT list_append(ids, area_id), list_intersect(s.devices, v.devices) AS common,
        expected * share
    FROM area_sets s JOIN visitors v ON area_id > ids[-1]
    WHERE len(common) >= 10 AND 100 * len(common) >= n
)
SELECT array_to_string(ids, ',') AS area_ids, len(ids)::INT AS n_areas, len(devices) AS n_devices,
    n_devices / n / expected AS lift
FROM area_sets, everyone WHERE len(ids) > 1
