SELECT * FROM case_slots
