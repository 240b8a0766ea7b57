WITH counted AS (SELECT * FROM sightings)
SELECT climac, area_id, visit_no, first_seen, last_seen, n_pings,
    epoch(last_seen - first_seen)::BIGINT + 30 AS seconds,
    epoch(first_seen - lag(last_seen) OVER (PARTITION BY climac, area_id ORDER BY visit_no))::BIGINT
        AS away_seconds
FROM ({{visits}})
