-- The first lines that have all ten features, with the episode that they lie in.
SELECT r.*, episode_id, start_ts, (episode_id IS NOT NULL)::INTEGER AS is_fault
FROM first_readings r
LEFT JOIN episode_bounds e ON e.turbine_id = r.turbine_id AND ts BETWEEN start_ts AND end_ts
WHERE list_count([
    wec_ava_windspeed, wec_max_windspeed, wec_ava_rotation, grid_power, grid_voltage,
    blade_angle, bearing_temp, stator_temp, converter_temp, ambient_temp
]) = 10
