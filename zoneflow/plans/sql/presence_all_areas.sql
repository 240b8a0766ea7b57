SELECT * EXCLUDE (reached), (rank() OVER (PARTITION BY climac ORDER BY reached))::INT AS arrival_no
FROM stays
