SELECT ping_id, climac, time AS window_start,
    if(bool_or(area_id = 102), 'in', 'out') AS area1_in,
    if(bool_or(area_id = 105), 'in', 'out') AS area2_in,
    if(bool_or(area_id = 110), 'in', 'out') AS area3_in,
    if(bool_or(area_id = 903), 'in', 'out') AS area4_in
FROM points LEFT JOIN ping_hits USING (x, y) GROUP BY ping_id, climac, time
