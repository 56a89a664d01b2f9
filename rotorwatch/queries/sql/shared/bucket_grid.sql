-- Every 10-minute bucket from a turbine's first reading through its last.
SELECT turbine_id, unnest(generate_series(min(bucket), max(bucket), INTERVAL 10 MINUTE)) AS bucket
FROM valid_readings
GROUP BY turbine_id
