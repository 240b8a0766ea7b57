WITH passages AS (
    SELECT t.climac, from_area, seconds, count(DISTINCT s.climac) - 1 AS crowd
    FROM transits t JOIN sightings s ON s.area_id = from_area
        AND s.seen_at <= started_at AND s.seen_at > started_at - INTERVAL 300 SECONDS
    WHERE (from_area, to_area) IN ((103, 105), (203, 205), (303, 305))
    GROUP BY ALL
)
SELECT from_area, crowd, count(*) AS n_devices, median(seconds) AS median_seconds,
    quantile_cont(seconds, 0.9) AS p90_seconds
FROM passages GROUP BY ALL
