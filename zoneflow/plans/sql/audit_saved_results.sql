WITH problems AS (
    SELECT case_id, unnest([
        if(case_id IS NULL OR case_id NOT IN (SELECT id FROM odcase), 'no_case', NULL),
        if(climac IS NULL, 'no_device', NULL),
        if(climac IS NOT NULL AND copy_no > 1, 'repeated_device', NULL),
        if(area1_last_seen < area1_first_seen OR area2_last_seen < area2_first_seen
            OR area3_last_seen < area3_first_seen, 'ends_before_start', NULL),
        if((area2_first_seen IS NOT NULL AND (area1_first_seen < area2_first_seen) IS NOT TRUE)
            OR (area3_first_seen IS NOT NULL AND (area2_first_seen < area3_first_seen) IS NOT TRUE),
            'out_of_order', NULL),
        if([area1_category, area2_category, area3_category] IS DISTINCT FROM called_for,
            'wrong_category', NULL)
    ]) AS problem
    FROM (
        SELECT *, row_number() OVER (PARTITION BY case_id, climac) AS copy_no,
            list_transform([area1_total, area2_total, area3_total], lambda total: {{category}})
                AS called_for
        FROM wifi_main
    )
)
SELECT case_id, problem, count(*) AS n FROM problems WHERE problem IS NOT NULL GROUP BY ALL
UNION ALL
SELECT id, 'no_rows', 0 FROM odcase ANTI JOIN wifi_main ON id = case_id
