CASE
    WHEN total = 0 THEN 'Just Seen'
    WHEN total >= 50 THEN '50+'
    WHEN total > 0 THEN greatest(total // 10 * 10, 1) || '-' || (total // 10 * 10 + 9)
END
