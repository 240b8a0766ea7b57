WITH asked AS (SELECT * FROM requests WHERE status = 'ok' AND processing_choice = 2),
asked_slots AS (
    SELECT request_id, generate_subscripts(route, 1)::INT AS slot, unnest(route) AS area_id
    FROM asked
),
inside AS (
    SELECT request_id, area_id, count(*) AS n_pings, count(DISTINCT climac) AS n_devices
    FROM asked JOIN matches ON NOT bounded OR time BETWEEN epoch(start_at) AND epoch(end_at)
    WHERE time > 0 AND time < 4102444800 GROUP BY ALL
),
chosen AS (SELECT * FROM request_pings WHERE processing_choice = 2),
remaining AS (
    SELECT request_id, slot, count(*) AS n_remaining
    FROM asked_slots JOIN ({{presence}}) ON run = request_id
    WHERE follows OR failed_hop >= slot GROUP BY ALL
)
SELECT request_id, slot, area_id, coalesce(n_pings, 0) AS n_pings,
    coalesce(n_devices, 0) AS n_devices, coalesce(n_remaining, 0) AS n_remaining
FROM asked_slots
LEFT JOIN inside USING (request_id, area_id) LEFT JOIN remaining USING (request_id, slot)
