SELECT ping_id, seen_at FROM usable
