SELECT sensor, (episode_id IS NOT NULL)::INTEGER AS is_fault, count(*) AS records,
    avg(num_value) AS mean_value, stddev_samp(num_value) AS stddev_value,
    min(num_value) AS min_value, max(num_value) AS max_value
FROM feature_records r
LEFT JOIN episode_bounds e ON e.turbine_id = r.turbine_id AND ts BETWEEN start_ts AND end_ts
WHERE num_value IS NOT NULL
GROUP BY ALL
