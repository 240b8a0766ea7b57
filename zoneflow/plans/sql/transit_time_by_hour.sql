WITH hops AS (
    SELECT * FROM transits
    WHERE (from_area, to_area)
        IN ((102, 103), (103, 105), (202, 203), (203, 205), (302, 303), (303, 305))
    QUALIFY count(*) OVER (PARTITION BY climac, from_area // 100) = 2
)
SELECT from_area, to_area, date_trunc('hour', started_at) AS hour, count(*) AS n_devices,
    avg(seconds) AS mean_seconds, median(seconds) AS median_seconds,
    quantile_cont(seconds, 0.9) AS p90_seconds
FROM hops GROUP BY ALL
