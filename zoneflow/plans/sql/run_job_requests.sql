WITH chosen AS (SELECT * FROM request_pings),
presence AS ({{presence}}),
counted AS (
    SELECT request_id, len(route)::INT AS n_slots,
        (SELECT count(*) FROM chosen WHERE run = request_id) AS n_pings,
        (SELECT count(*) FROM presence
            WHERE run = request_id AND (follows OR processing_choice = 1))
            AS n_rows
    FROM requests WHERE status = 'ok'
)
SELECT request_id,
    CASE WHEN status != 'ok' THEN 'rejected' WHEN n_pings = 0 THEN 'no_pings'
        WHEN n_rows = 0 THEN 'no_match' ELSE 'written' END AS outcome,
    n_slots, n_pings, n_rows
FROM requests LEFT JOIN counted USING (request_id)
