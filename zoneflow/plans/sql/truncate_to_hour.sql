SELECT date_trunc('hour', COLUMNS('first_seen')) FROM wifi_main
