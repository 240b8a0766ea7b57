SELECT area2_category AS value, count(*) AS n,
    (row_number() OVER (ORDER BY area2_category))::INT AS bar_no
FROM wifi_main WHERE area2_category IS NOT NULL GROUP BY area2_category
