SELECT area_id, make_timestamp((time // 300 - earlier) * 300000000) AS period_start,
    count(DISTINCT climac) AS n_devices, count(*) AS n_pings
FROM timely_sightings, range(3) AS periods(earlier) GROUP BY ALL
