SELECT * EXCLUDE (tick_5s, tick_10s) FROM valid_statuses WHERE status_record_id BETWEEN 604 AND 611
