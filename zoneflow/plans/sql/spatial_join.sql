SELECT ping_id, area_id, climac, time AS window_start FROM matches
