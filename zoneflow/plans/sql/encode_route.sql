SELECT case_id, route[1] AS origin_id, route[2:]::VARCHAR AS destination_id
FROM (SELECT case_id, list(area_id ORDER BY slot) AS route FROM case_slots GROUP BY case_id)
