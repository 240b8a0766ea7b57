WITH RECURSIVE located AS (
    SELECT [floor(x / 5), floor(y / 5)]::BIGINT[] AS cell, climac,
        ping_id NOT IN (SELECT ping_id FROM matches) AS uncovered
    FROM usable WHERE x IS NOT NULL
),
busy AS (
    SELECT cell, count(DISTINCT climac) AS n FROM located GROUP BY cell
    QUALIFY n * count(*) OVER () >= 2 * sum(n) OVER ()
),
touching AS (
    SELECT a.cell, b.cell AS neighbour FROM busy a, busy b
    WHERE abs(a.cell[1] - b.cell[1]) <= 1 AND abs(a.cell[2] - b.cell[2]) <= 1
),
linked AS (
    SELECT cell AS origin, cell FROM touching GROUP BY cell HAVING cell = min(neighbour)
    UNION
    SELECT origin, neighbour FROM linked JOIN touching USING (cell)
)
SELECT lowest[1] AS cell_x, lowest[2] AS cell_y, count(DISTINCT cell) AS n_cells,
    count(*) AS n_pings,
    count(DISTINCT climac) AS n_devices, count(*) FILTER (uncovered) AS n_uncovered
FROM located JOIN (SELECT cell, min(origin) AS lowest FROM linked GROUP BY cell) USING (cell)
GROUP BY ALL
