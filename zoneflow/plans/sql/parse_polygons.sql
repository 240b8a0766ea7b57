SELECT id AS area_id, coalesce(vertex_no, 0) AS vertex_no, x, y
FROM area LEFT JOIN vertices ON id = area_id
