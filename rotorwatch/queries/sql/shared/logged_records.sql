-- The telemetry log as one record per sensor.
SELECT turbine_id, sensor, ts, num_value, NULL::VARCHAR AS text_value
FROM (
    SELECT turbine_id, ts,
        COLUMNS(* EXCLUDE (line_id, turbine_id, ts, bucket, control_mode))::DOUBLE
    FROM first_readings
) UNPIVOT INCLUDE NULLS (num_value FOR sensor IN (COLUMNS(* EXCLUDE (turbine_id, ts))))
UNION ALL
SELECT turbine_id, 'control_mode', ts, NULL, control_mode
FROM first_readings
