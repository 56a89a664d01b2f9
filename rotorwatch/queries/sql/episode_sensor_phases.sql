SELECT turbine_id, episode_id, sensor,
    CASE WHEN ts < start_ts THEN 'before' WHEN ts > end_ts THEN 'after' ELSE 'during' END AS phase,
    count(*) AS records, avg(num_value) AS mean_value,
    min(num_value) AS min_value, max(num_value) AS max_value
FROM feature_records JOIN episode_bounds USING (turbine_id)
WHERE num_value IS NOT NULL AND ts BETWEEN start_ts - INTERVAL 1 HOUR AND end_ts + INTERVAL 1 HOUR
GROUP BY ALL
