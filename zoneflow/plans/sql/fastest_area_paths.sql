WITH RECURSIVE links AS (
    SELECT from_area, to_area, median(seconds) AS cost FROM steps WHERE seconds > 0
    GROUP BY ALL HAVING count(*) >= 3
),
walks AS (
    SELECT from_area, to_area, cost AS seconds, 1 AS n_links, to_area AS next_area FROM links
    UNION ALL
    SELECT w.from_area, l.to_area, min(seconds + cost), n_links + 1,
        first(next_area ORDER BY seconds + cost, next_area)
    FROM walks w JOIN links l ON w.to_area = l.from_area
    WHERE n_links < (SELECT count(DISTINCT to_area) FROM links)
    GROUP BY w.from_area, l.to_area, n_links
)
SELECT * FROM walks WHERE from_area != to_area
QUALIFY row_number() OVER (PARTITION BY from_area, to_area ORDER BY seconds, n_links) = 1
