SELECT from_area, to_area, count(*) AS n_devices,
    count(*) / (SELECT count(*) FROM stays WHERE area_id = from_area) AS share,
    min(seconds) AS min_seconds, avg(seconds) AS mean_seconds, median(seconds) AS median_seconds
FROM transits GROUP BY from_area, to_area
