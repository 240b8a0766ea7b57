WITH journeys AS (
    SELECT a.area_id AS from_area, a.area_id + 3 AS to_area, b.reached IS NOT NULL AS arrived,
        coalesce(b.reached, last_heard) - a.reached AS seconds
    FROM stays a
    JOIN (SELECT climac, max(time) AS last_heard FROM usable GROUP BY climac) USING (climac)
    LEFT JOIN stays b ON b.climac = a.climac AND b.area_id = a.area_id + 3
    WHERE a.area_id IN (102, 202, 302) AND (b.reached IS NULL OR b.reached > a.reached)
),
durations AS (
    SELECT from_area, to_area, seconds,
        (sum(count(*)) OVER (PARTITION BY from_area ORDER BY seconds DESC))::BIGINT AS n_underway,
        count(*) FILTER (arrived) AS n_arrived, count(*) FILTER (NOT arrived) AS n_lost
    FROM journeys GROUP BY from_area, to_area, seconds
)
SELECT *, 1 - product(1 - n_arrived / n_underway) OVER (PARTITION BY from_area ORDER BY seconds)
    AS arrived_share
FROM durations
