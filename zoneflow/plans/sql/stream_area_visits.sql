WITH counted AS (SELECT * FROM timely_sightings)
SELECT climac, area_id, first_seen, last_seen, total, category, n_pings FROM ({{visits}})
