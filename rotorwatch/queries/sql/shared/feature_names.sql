-- The ten features in model order.
SELECT unnest(names) AS feature, (generate_subscripts(names, 1) - 1)::INTEGER AS feature_no
FROM (SELECT [
    'wec_ava_windspeed', 'wec_max_windspeed', 'wec_ava_rotation', 'grid_power',
    'grid_voltage', 'blade_angle', 'bearing_temp', 'stator_temp', 'converter_temp',
    'ambient_temp'
] AS names)
