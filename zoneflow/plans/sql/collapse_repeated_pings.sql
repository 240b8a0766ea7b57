SELECT climac, time // 30 * 30 AS window_start, ping_id, x, y,
    count(*) OVER (PARTITION BY climac, time // 30) AS n_pings
FROM usable
QUALIFY row_number() OVER (
    PARTITION BY climac, time // 30 ORDER BY x IS NULL, stored_at DESC, ping_id DESC
) = 1
