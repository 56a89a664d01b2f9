-- The sensor store, NaN as null.
SELECT turbine_id, sensor, ts, if(isnan(num_value), NULL, num_value) AS num_value, text_value
FROM sensor_store
