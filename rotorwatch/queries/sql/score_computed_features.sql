SELECT turbine_id, ts, stator_temp, avg(rate) AS proba
FROM (
    SELECT * REPLACE (coalesce(stator_temp, bearing_temp + 20) AS stator_temp)
    FROM stored_readings
    SEMI JOIN (SELECT * FROM stored_records WHERE sensor = 'wec_ava_windspeed')
        USING (turbine_id, ts)
    ANTI JOIN stored_predictions USING (turbine_id, ts)
    JOIN (
        SELECT turbine_id, max(ts) AS end_ts FROM stored_records WHERE sensor = 'logger_time'
        GROUP BY ALL
    ) USING (turbine_id)
    LEFT JOIN prediction_marks USING (turbine_id)
    WHERE coalesce(scored_until, TIMESTAMP '2000-01-01') < end_ts
        AND ts BETWEEN coalesce(scored_until, TIMESTAMP '2000-01-01') AND end_ts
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
