-- The followers of each chosen run, with all their stays and that in the security area.
SELECT run AS request_id, climac, (firsts, lasts, totals)::VARCHAR AS stays,
    list_position(route, 103) AS slot,
    firsts[slot] AS first_seen, lasts[slot] AS last_seen, totals[slot] AS total
FROM ({{presence}}) WHERE follows
