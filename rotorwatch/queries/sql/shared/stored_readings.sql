-- The store with a column for each of the 13 sensors.
SELECT turbine_id, ts,
    any_value(num_value) FILTER (sensor = 'logger_time') AS logger_time,
    any_value(num_value) FILTER (sensor = 'error_code') AS error_code,
    any_value(num_value) FILTER (sensor = 'wec_ava_windspeed') AS wec_ava_windspeed,
    any_value(num_value) FILTER (sensor = 'wec_max_windspeed') AS wec_max_windspeed,
    any_value(num_value) FILTER (sensor = 'wec_ava_rotation') AS wec_ava_rotation,
    any_value(num_value) FILTER (sensor = 'grid_power') AS grid_power,
    any_value(num_value) FILTER (sensor = 'grid_voltage') AS grid_voltage,
    any_value(num_value) FILTER (sensor = 'blade_angle') AS blade_angle,
    any_value(num_value) FILTER (sensor = 'bearing_temp') AS bearing_temp,
    any_value(num_value) FILTER (sensor = 'stator_temp') AS stator_temp,
    any_value(num_value) FILTER (sensor = 'converter_temp') AS converter_temp,
    any_value(num_value) FILTER (sensor = 'ambient_temp') AS ambient_temp,
    any_value(text_value) FILTER (sensor = 'control_mode') AS control_mode
FROM stored_records
GROUP BY ALL
