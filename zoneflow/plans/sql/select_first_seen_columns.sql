SELECT COLUMNS('first_seen') FROM wifi_main
