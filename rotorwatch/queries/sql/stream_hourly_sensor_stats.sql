SELECT turbine_id, sensor, date_trunc('hour', ts) AS hour_start,
    count(*) AS records, count(*) - count(num_value) AS missing,
    min(num_value) AS min_value, avg(num_value) AS mean_value, max(num_value) AS max_value
FROM feature_records
GROUP BY ALL
