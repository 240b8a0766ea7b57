WITH runs(run, area_ids, first_day, last_day) AS (
    VALUES (1, [102], DATE '2024-03-04', DATE '2024-03-07'),
        (2, [102, 103, 105], '2024-03-08', '2024-03-12'),
        (3, [108, 109], '2024-03-13', '2024-03-17'),
        (4, [108, 109], '2024-03-13', '2024-03-17')
),
chosen AS (SELECT * FROM runs JOIN usable ON seen_at::DATE BETWEEN first_day AND last_day)
SELECT climac, COLUMNS('^(main|area\d)_') FROM ({{presence}})
