SELECT request_id, status, if(bounded, epoch(start_at)::BIGINT, NULL) AS start_epoch,
    if(bounded, epoch(end_at)::BIGINT, NULL) AS end_epoch, route,
    (len(area_ids) - len(route))::INT AS n_unknown
FROM requests WHERE status = 'ok'
UNION ALL BY NAME
SELECT request_id, status FROM requests WHERE status != 'ok'
