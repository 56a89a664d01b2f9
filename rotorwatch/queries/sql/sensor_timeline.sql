SELECT * EXCLUDE (line_id, has_error, has_missing), has_error, has_missing FROM logged_sensor_ticks
