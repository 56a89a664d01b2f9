SELECT turbine_id, tick AS fault_tick,
    r.* EXCLUDE (line_id, turbine_id, logger_time, error_code, control_mode, bucket)
FROM (SELECT DISTINCT turbine_id, tick FROM valid_faults) JOIN first_readings r USING (turbine_id)
WHERE ts BETWEEN tick - INTERVAL 1 HOUR AND tick
