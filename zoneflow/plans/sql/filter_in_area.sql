SELECT ping_id, climac, time, x, y FROM sightings WHERE area_id = 105
