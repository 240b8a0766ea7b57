SELECT *,
    NULL::TIMESTAMP AS area4_first_seen, NULL::TIMESTAMP AS area4_last_seen,
    NULL::BIGINT AS area4_total, NULL::VARCHAR AS area4_category,
    NULL::TIMESTAMP AS area5_first_seen, NULL::TIMESTAMP AS area5_last_seen,
    NULL::BIGINT AS area5_total, NULL::VARCHAR AS area5_category
FROM wifi_main
