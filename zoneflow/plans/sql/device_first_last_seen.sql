SELECT climac, min(seen_at) AS main_first_seen, max(seen_at) AS main_last_seen
FROM usable GROUP BY climac
