WITH boxes AS (
    SELECT area_id, (max(x) - min(x)) * (max(y) - min(y)) AS box FROM vertices GROUP BY area_id
),
places AS (
    SELECT climac, time, first(area_id ORDER BY box, area_id) AS place
    FROM fixes JOIN ping_hits USING (x, y) JOIN boxes USING (area_id) GROUP BY ALL
),
marked AS (
    SELECT *, (place = lag(place) OVER track AND time - lag(time) OVER track <= 300)
        IS NOT TRUE AS opens
    FROM places WINDOW track AS (PARTITION BY climac ORDER BY time)
),
runs AS (
    SELECT climac, run_no, place, min(time) AS since, max(time) AS till
    FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY climac ORDER BY time) AS run_no FROM marked)
    GROUP BY ALL
)
SELECT a.place AS from_area, b.place AS to_area, count(*) AS n_moves,
    count(DISTINCT a.climac) AS n_devices, median(b.since - a.since) AS median_seconds
FROM runs a JOIN runs b ON a.climac = b.climac AND b.run_no = a.run_no + 1
WHERE b.since - a.till <= 300 GROUP BY ALL
