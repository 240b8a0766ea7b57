-- Each distinct point of spots with each area whose edges it crosses an odd number of times.
SELECT x, y, area_id
FROM (SELECT DISTINCT x, y FROM spots)
JOIN edges ON least(y1, y2) < y AND y <= greatest(y1, y2)
WHERE x <= greatest(x1, x2) AND (x1 = x2 OR x <= (y - y1) * (x2 - x1) / (y2 - y1) + x1)
GROUP BY ALL HAVING count(*) % 2 = 1
