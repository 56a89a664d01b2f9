-- The valid telemetry lines with their 10-minute bucket, NaN as null.
SELECT line_id, turbine_id, ts, logger_time, error_code,
    if(isnan(wec_ava_windspeed), NULL, wec_ava_windspeed) AS wec_ava_windspeed,
    if(isnan(wec_max_windspeed), NULL, wec_max_windspeed) AS wec_max_windspeed,
    if(isnan(wec_ava_rotation), NULL, wec_ava_rotation) AS wec_ava_rotation,
    if(isnan(grid_power), NULL, grid_power) AS grid_power,
    if(isnan(grid_voltage), NULL, grid_voltage) AS grid_voltage,
    if(isnan(blade_angle), NULL, blade_angle) AS blade_angle,
    if(isnan(bearing_temp), NULL, bearing_temp) AS bearing_temp,
    if(isnan(stator_temp), NULL, stator_temp) AS stator_temp,
    if(isnan(converter_temp), NULL, converter_temp) AS converter_temp,
    if(isnan(ambient_temp), NULL, ambient_temp) AS ambient_temp,
    control_mode,
    make_timestamp(round_even(epoch(ts) / 600, 0)::BIGINT * 600000000) AS bucket
FROM scada_lines
WHERE ts IS NOT NULL
