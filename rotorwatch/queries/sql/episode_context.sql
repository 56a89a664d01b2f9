SELECT turbine_id, episode_id, t.* EXCLUDE (turbine_id, bucket, line_id, has_error),
    (tick BETWEEN start_ts AND end_ts)::INTEGER AS is_fault
FROM logged_sensor_ticks t JOIN episode_bounds USING (turbine_id)
WHERE tick BETWEEN start_ts - INTERVAL 1 HOUR AND end_ts + INTERVAL 1 HOUR
