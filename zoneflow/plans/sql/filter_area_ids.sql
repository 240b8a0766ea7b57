SELECT * FROM area WHERE id IN (SELECT area_id FROM case_slots)
