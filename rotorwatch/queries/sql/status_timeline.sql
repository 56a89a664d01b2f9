SELECT * FROM status_ticks_10s
