SELECT wifi_main.*, odcase.* EXCLUDE (id)
FROM wifi_main JOIN odcase ON case_id = id
WHERE origin_id IN (102, 202, 302) AND (
    origin_entrance IS NULL OR origin_exit IS NULL
    OR (origin_entrance <= origin_exit AND origin_entrance <= '2024-03-03 23:59:59'
        AND origin_exit >= '2024-02-26 00:00:00')
)
