SELECT turbine_id, ts,
    [
        wec_ava_windspeed, wec_max_windspeed, wec_ava_rotation, grid_power, grid_voltage,
        blade_angle, bearing_temp, stator_temp, converter_temp, ambient_temp,
        (logger_time IS NULL)::DOUBLE
    ] AS features,
    list_count(features) = 11 AS is_complete
FROM stored_readings
SEMI JOIN (SELECT * FROM sensor_store WHERE sensor = 'wec_ava_windspeed') USING (turbine_id, ts)
