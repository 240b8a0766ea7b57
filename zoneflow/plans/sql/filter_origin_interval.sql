SELECT * FROM wifi_main
WHERE area1_first_seen >= '2024-01-15 06:00:00' AND area1_last_seen <= '2024-03-01 18:00:00'
