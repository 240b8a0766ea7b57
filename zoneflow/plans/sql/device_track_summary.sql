WITH legs AS (
    SELECT climac, x - lag(x) OVER track AS dx, y - lag(y) OVER track AS dy,
        time - lag(time) OVER track AS dt,
            if(dt <= 300, dx * dx + dy * dy > 9 * dt * dt, NULL) AS jump
    FROM fixes WINDOW track AS (PARTITION BY climac ORDER BY time)
)
SELECT climac, count(*) AS n_fixes, count(*) FILTER (jump) AS n_jumps,
    coalesce(sum(sqrt(dx * dx + dy * dy)) FILTER (NOT jump), 0) AS metres,
    coalesce(sum(dt) FILTER (NOT jump), 0)::BIGINT AS seconds, metres / nullif(seconds, 0) AS speed
FROM legs GROUP BY climac
