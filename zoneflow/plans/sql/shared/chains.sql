-- The chains of rotated addresses among the devices of fixes.
WITH RECURSIVE tracks AS (
    SELECT climac, min(time) AS t0, arg_min(x, time) AS x0, arg_min(y, time) AS y0,
        max(time) AS t1, arg_max(x, time) AS x1, arg_max(y, time) AS y1
    FROM fixes GROUP BY climac HAVING count(*) >= 3
),
links AS (
    SELECT a.climac, b.climac AS successor, b.t0 - a.t1 AS gap,
        (b.x0 - a.x1) * (b.x0 - a.x1) + (b.y0 - a.y1) * (b.y0 - a.y1) AS squared
    FROM tracks a JOIN tracks b ON b.t0 > a.t1 AND b.t0 <= a.t1 + 180
    WHERE squared <= 25
    QUALIFY row_number() OVER (PARTITION BY a.climac ORDER BY gap, squared, b.climac) = 1
        AND row_number() OVER (PARTITION BY b.climac ORDER BY gap, squared, a.climac) = 1
),
chains AS (
    SELECT climac, climac AS chain_id, 1 AS link_no FROM tracks
    WHERE climac NOT IN (SELECT successor FROM links)
    UNION ALL
    SELECT successor, chain_id, link_no + 1 FROM chains JOIN links USING (climac)
)
SELECT *, (count(*) OVER (PARTITION BY chain_id))::INT AS chain_length FROM chains
