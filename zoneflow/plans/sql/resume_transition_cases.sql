WITH chosen AS (SELECT * FROM request_pings WHERE processing_choice = 2),
followers AS (
    SELECT run AS request_id, count(*) AS n_rows FROM ({{presence}}) WHERE follows GROUP BY run
)
SELECT request_id, case_id - 1 + row_number() OVER (ORDER BY request_id) AS case_id,
    case_description AS case_describe, route[1] AS origin_id, route[2:]::VARCHAR AS destination_id,
    start_at AS origin_entrance, end_at AS origin_exit, n_rows
FROM requests JOIN followers USING (request_id), next_case
