SELECT turbine_id, bucket, line_id, ts AS reading_ts, * EXCLUDE (turbine_id, bucket, line_id, ts),
    (logger_time IS NULL)::INTEGER AS has_missing
FROM bucket_grid LEFT JOIN valid_readings USING (turbine_id, bucket)
