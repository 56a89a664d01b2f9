SELECT turbine_id, table_name, min(ts) AS first_ts, max(ts) AS last_ts,
    count(DISTINCT ts) AS distinct_times
FROM (
    SELECT turbine_id, 'scada_raw' AS table_name, ts FROM valid_readings
    UNION ALL SELECT turbine_id, 'status_log', ts FROM valid_statuses
    UNION ALL SELECT turbine_id, 'fault_log', ts FROM valid_faults
    UNION ALL SELECT turbine_id, 'sensor_store', ts FROM sensor_store
    UNION ALL SELECT turbine_id, 'stored_predictions', ts FROM stored_predictions
)
GROUP BY ALL
