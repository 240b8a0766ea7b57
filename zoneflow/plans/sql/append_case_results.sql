SELECT * FROM wifi_main
UNION ALL
SELECT climac, COLUMNS('^area\d_'), case_id FROM ({{lounge_presence}}), next_case WHERE follows
