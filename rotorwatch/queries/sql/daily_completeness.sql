SELECT turbine_id, bucket::DATE AS grid_date,
    count(DISTINCT bucket) AS expected,
    count(DISTINCT bucket) FILTER (logger_time IS NOT NULL) AS observed,
    observed / expected AS completeness,
    count(line_id) AS readings,
    count(line_id) FILTER (error_code IS DISTINCT FROM 0) AS error_readings,
    (10 * readings - sum(list_count([
        wec_ava_windspeed, wec_max_windspeed, wec_ava_rotation, grid_power, grid_voltage,
        blade_angle, bearing_temp, stator_temp, converter_temp, ambient_temp
    ])))::BIGINT AS missing_cells
FROM bucket_grid LEFT JOIN valid_readings USING (turbine_id, bucket)
GROUP BY turbine_id, grid_date
