WITH legs AS (
    SELECT climac, time AS t0, x AS x0, y AS y0,
        lead(time) OVER track AS t1, lead(x) OVER track AS x1, lead(y) OVER track AS y1
    FROM fixes WINDOW track AS (PARTITION BY climac ORDER BY time) QUALIFY t1 - t0 <= 300
),
spots AS (
    SELECT climac, seen_at, x, y, false AS filled FROM fixes
    UNION ALL
    SELECT climac, make_timestamp(t * 1000000),
        x0 + (x1 - x0) * (t - t0) / (t1 - t0), y0 + (y1 - y0) * (t - t0) / (t1 - t0), true
    FROM (SELECT *, unnest(range(t0 + 30, t1, 30)) AS t FROM legs)
)
SELECT climac, area_id, count(*) FILTER (NOT filled) AS n_fixes,
    count(*) FILTER (filled) AS n_filled,
    {{stay}}
FROM spots JOIN ({{hits}}) USING (x, y) GROUP BY climac, area_id
