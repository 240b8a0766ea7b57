WITH chosen AS (SELECT 1 AS run, [108, 109] AS area_ids, * FROM usable)
SELECT climac, COLUMNS('^area[12]_') FROM ({{presence}}) WHERE follows ORDER BY climac LIMIT 5
