SELECT ping_id, x IS NOT NULL AS has_point, x, y FROM points
