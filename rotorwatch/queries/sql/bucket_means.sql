SELECT turbine_id, bucket, count(line_id) AS readings,
    avg(COLUMNS(* EXCLUDE (turbine_id, bucket, line_id, ts, logger_time, error_code, control_mode)))
FROM bucket_grid LEFT JOIN valid_readings USING (turbine_id, bucket)
GROUP BY turbine_id, bucket
