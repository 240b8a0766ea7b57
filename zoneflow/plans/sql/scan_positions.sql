SELECT * FROM pings
