-- The forest's probability for each wind speed record of the telemetry log.
SELECT turbine_id, ts, avg(rate) AS proba
FROM (
    SELECT *
    FROM (SELECT turbine_id, ts, sensor, num_value FROM logged_records)
    PIVOT (any_value(num_value) FOR sensor IN (
        'wec_ava_windspeed', 'wec_max_windspeed', 'wec_ava_rotation', 'grid_power',
        'grid_voltage', 'blade_angle', 'bearing_temp', 'stator_temp', 'converter_temp',
        'ambient_temp'
    ))
    SEMI JOIN (SELECT * FROM logged_records WHERE sensor = 'wec_ava_windspeed')
        USING (turbine_id, ts)
)
LEFT JOIN leaf_boxes
    ON wec_ava_windspeed > low_1 AND wec_ava_windspeed <= high_1
    AND wec_max_windspeed > low_2 AND wec_max_windspeed <= high_2
    AND wec_ava_rotation > low_3 AND wec_ava_rotation <= high_3
    AND grid_power > low_4 AND grid_power <= high_4
    AND grid_voltage > low_5 AND grid_voltage <= high_5
    AND blade_angle > low_6 AND blade_angle <= high_6
    AND bearing_temp > low_7 AND bearing_temp <= high_7
    AND stator_temp > low_8 AND stator_temp <= high_8
    AND converter_temp > low_9 AND converter_temp <= high_9
    AND ambient_temp > low_10 AND ambient_temp <= high_10
GROUP BY ALL
