SELECT climac, area_id, category FROM stays
