WITH chosen AS (SELECT * FROM request_pings WHERE processing_choice = 2)
SELECT run AS request_id, climac, generate_subscripts(route, 1)::INT AS slot,
    unnest(route) AS area_id, unnest(firsts) AS first_seen, unnest(lasts) AS last_seen,
    unnest(totals) AS total, unnest(categories) AS category
FROM ({{presence}}) WHERE follows
