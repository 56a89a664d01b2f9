SELECT turbine_id, sensor, ts, num_value
FROM stored_records
WHERE sensor IN ('wec_ava_windspeed', 'wec_max_windspeed', 'wec_ava_rotation')
    AND ts BETWEEN TIMESTAMP '2014-05-01' AND TIMESTAMP '2015-01-01'
