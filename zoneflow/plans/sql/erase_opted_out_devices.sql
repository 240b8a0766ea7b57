WITH messages AS (FROM ping_feed),
addressed AS (
    SELECT table_name, is_staff, nullif(
        translate(trim(climac, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ''
    ) AS address
    FROM (
        SELECT 'pings' AS table_name, climac, false AS is_staff FROM pings
        UNION ALL SELECT 'ping_feed', climac, false FROM ({{documents}})
        UNION ALL SELECT 'wifi_main', climac, false FROM wifi_main
        UNION ALL SELECT 'device_labels', climac, device_kind = 'staff' FROM device_labels
    )
),
listed AS (SELECT DISTINCT address FROM addressed WHERE is_staff AND address IS NOT NULL),
found AS (
    SELECT table_name AS found_in, listed.address AS found_as
    FROM addressed LEFT JOIN listed USING (address)
)
SELECT table_name, address, count(found_in) AS rows_before,
    count(found_in) FILTER (address IS NULL) AS rows_after
FROM unnest(['pings', 'ping_feed', 'wifi_main', 'device_labels']) AS names(table_name)
CROSS JOIN (FROM listed UNION ALL SELECT NULL)
LEFT JOIN found ON found_in = table_name AND found_as IS NOT DISTINCT FROM address
GROUP BY ALL
