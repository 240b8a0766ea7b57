SELECT * FROM odcase
UNION ALL
SELECT case_id, 'Check-in to lounge', 102, '[103, 105]',
    TIMESTAMP '2024-03-04 06:00:00', TIMESTAMP '2024-03-17 18:00:00'
FROM next_case
