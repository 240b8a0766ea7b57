WITH located AS (
    SELECT floor(x / 5)::BIGINT AS cell_x, floor(y / 5)::BIGINT AS cell_y, climac,
        hour(seen_at)::INT AS hour, count(*) OVER (PARTITION BY cell_x, cell_y, hour) AS in_hour
    FROM usable WHERE x IS NOT NULL
)
SELECT cell_x, cell_y, count(*) AS n_pings, count(DISTINCT climac) AS n_devices,
    first(hour ORDER BY in_hour DESC, hour) AS busiest_hour
FROM located GROUP BY ALL
