SELECT climac, area_id, first_seen, last_seen FROM stays
