SELECT * REPLACE (nullif(control_mode, '') AS control_mode)
FROM stored_readings
SEMI JOIN (
    SELECT *
    FROM sensor_store
    WHERE sensor IN ('logger_time', 'error_code', 'control_mode')
        OR sensor IN (SELECT feature FROM feature_names)
) USING (turbine_id, ts)
