SELECT id AS case_id, floor(epoch(origin_entrance))::BIGINT AS start_epoch,
    floor(epoch(origin_exit))::BIGINT AS end_epoch
FROM odcase
