WITH routes AS (
    SELECT a.from_area AS first_area, a.to_area AS second_area, b.to_area AS third_area,
        count(*) AS n_devices, avg(a.seconds + b.seconds) AS mean_seconds
    FROM steps a JOIN steps b ON a.climac = b.climac AND a.to_area = b.from_area
    WHERE a.seconds > 0 AND b.seconds > 0 GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY n_devices DESC, first_area, second_area, third_area))::INT
    AS route_rank, *
FROM routes QUALIFY route_rank <= 100
