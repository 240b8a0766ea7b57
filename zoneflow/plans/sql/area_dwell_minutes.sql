SELECT climac, area_id, total FROM stays
