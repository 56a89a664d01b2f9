SELECT f.*, (
    (r.logger_time IS DISTINCT FROM f.logger_time)::INTEGER +
    (r.error_code IS DISTINCT FROM f.error_code)::INTEGER +
    (r.wec_ava_windspeed IS DISTINCT FROM f.wec_ava_windspeed)::INTEGER +
    (r.wec_max_windspeed IS DISTINCT FROM f.wec_max_windspeed)::INTEGER +
    (r.wec_ava_rotation IS DISTINCT FROM f.wec_ava_rotation)::INTEGER +
    (r.grid_power IS DISTINCT FROM f.grid_power)::INTEGER +
    (r.grid_voltage IS DISTINCT FROM f.grid_voltage)::INTEGER +
    (r.blade_angle IS DISTINCT FROM f.blade_angle)::INTEGER +
    (r.bearing_temp IS DISTINCT FROM f.bearing_temp)::INTEGER +
    (r.stator_temp IS DISTINCT FROM f.stator_temp)::INTEGER +
    (r.converter_temp IS DISTINCT FROM f.converter_temp)::INTEGER +
    (r.ambient_temp IS DISTINCT FROM f.ambient_temp)::INTEGER +
    (r.control_mode IS DISTINCT FROM f.control_mode)::INTEGER
) AS filled_cells
FROM (
    SELECT line_id, turbine_id, ts,
        last_value(COLUMNS(* EXCLUDE (line_id, turbine_id, ts, bucket)) IGNORE NULLS)
            OVER (PARTITION BY turbine_id ORDER BY ts, line_id)
    FROM valid_readings
) f
JOIN valid_readings r ON r.line_id = f.line_id
