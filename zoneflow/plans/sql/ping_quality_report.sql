WITH marked AS (
    SELECT *, ping_id > min(ping_id) OVER (PARTITION BY climac, time, position_text) AS repeated,
        x IS NOT NULL AND ping_id NOT IN (SELECT ping_id FROM matches) AS outside
    FROM points
)
SELECT stored_at::DATE AS day, count(*) AS n_pings,
    count(*) FILTER (climac IS NULL) AS n_no_device,
    count(*) FILTER (time IS NULL OR time <= 0 OR time >= 4102444800) AS n_bad_time,
    count(*) FILTER (x IS NULL) AS n_no_point,
    count(*) FILTER (outside) AS n_outside,
    count(*) FILTER (usable AND epoch(stored_at) - time > 3600) AS n_late,
    count(*) FILTER (repeated) AS n_repeats,
    count(DISTINCT climac) AS n_devices
FROM marked GROUP BY ALL
