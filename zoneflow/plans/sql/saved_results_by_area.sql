SELECT case_id, climac, slot, area_id, first_seen, last_seen, total, category
FROM saved_slots LEFT JOIN case_slots USING (case_id, slot) WHERE first_seen IS NOT NULL
