-- The machines and shared addresses among the devices of usable.
WITH located AS (
    SELECT *, quantile_disc(x, 0.5) OVER device AS home_x,
        quantile_disc(y, 0.5) OVER device AS home_y,
        max(x) OVER moment - min(x) OVER moment > 50 OR max(y) OVER moment - min(y) OVER moment > 50
            AS split
    FROM usable WHERE x IS NOT NULL
    WINDOW device AS (PARTITION BY climac), moment AS (PARTITION BY climac, time)
)
SELECT climac, count(*) AS n_pings, count(DISTINCT seen_at::DATE) AS n_days, home_x, home_y,
    count(DISTINCT time) FILTER (split) AS n_split_times,
    n_days >= 3
        AND 10 * count(*) FILTER (abs(x - home_x) <= 5 AND abs(y - home_y) <= 5) >= 9 * n_pings
        AS stationary,
    n_split_times >= 3 AS shared
FROM located GROUP BY climac, home_x, home_y HAVING stationary OR shared
