WITH counted AS (
    SELECT *, (SELECT count(*) FROM wifi_main WHERE case_id = id) AS rows_before,
        (SELECT count(*) FROM (SELECT DISTINCT * FROM wifi_main) WHERE case_id = id) AS n_distinct
    FROM odcase
)
SELECT id AS case_id,
    first_value(id) OVER (
        PARTITION BY origin_id, replace(destination_id, ' ', ''), origin_entrance, origin_exit
        ORDER BY rows_before = 0, id DESC
    ) AS kept_id,
    rows_before, if(id = kept_id, n_distinct, 0) AS rows_after
FROM counted
