SELECT * EXCLUDE (bucket), (error_code IS DISTINCT FROM 0)::INTEGER AS has_error
FROM valid_readings
