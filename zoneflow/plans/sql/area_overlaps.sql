WITH totals AS (SELECT area_id, count(*) AS n FROM sightings GROUP BY area_id),
shared AS (
    SELECT a.area_id AS area_a, b.area_id AS area_b, count(*) AS n_shared
    FROM sightings a JOIN sightings b USING (ping_id) WHERE a.area_id < b.area_id GROUP BY ALL
),
ties AS (
    SELECT a.area_id AS area_a, b.area_id AS area_b, count(*) AS n_tied
    FROM stays a JOIN stays b USING (climac, reached) GROUP BY ALL
)
SELECT shared.*, n_shared / (SELECT n FROM totals WHERE area_id = area_a) AS share_of_a,
    n_shared / (SELECT n FROM totals WHERE area_id = area_b) AS share_of_b,
    coalesce(n_tied, 0) AS n_tied
FROM shared LEFT JOIN ties USING (area_a, area_b)
