SELECT line_id, tick, t.* EXCLUDE (line_id, tick, bucket, has_error),
    (episode_id IS NOT NULL)::INTEGER AS is_fault, episode_id
FROM logged_sensor_ticks t
LEFT JOIN episode_bounds e ON e.turbine_id = t.turbine_id AND tick BETWEEN start_ts AND end_ts
WHERE reading_ts BETWEEN TIMESTAMP '2014-05-01' AND TIMESTAMP '2015-01-01'
