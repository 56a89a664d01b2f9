SELECT t.* EXCLUDE (bucket, line_id, has_error, status_record_id),
    (episode_id IS NOT NULL)::INTEGER AS is_fault, episode_id
FROM (SELECT * FROM logged_sensor_ticks FULL JOIN status_ticks_10s USING (turbine_id, tick)) t
LEFT JOIN episode_bounds e ON e.turbine_id = t.turbine_id AND tick BETWEEN start_ts AND end_ts
