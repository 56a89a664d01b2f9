WITH kinds AS (
    SELECT sensor, coalesce(bool_and(is_missing OR is_number), true) AS is_numeric
    FROM (SELECT DISTINCT unnest(sensors[2:]) AS sensor FROM accepted_files)
    LEFT JOIN uploaded_cells USING (sensor)
    GROUP BY ALL
), winners AS (
    SELECT turbine_id, sensor, ts, CASE WHEN NOT is_missing THEN cell END AS cell
    FROM uploaded_cells
    WHERE sensor <> 'datetime'
    QUALIFY row_number() OVER (PARTITION BY turbine_id, sensor, ts ORDER BY file_id, line_no) = 1
)
SELECT turbine_id, ts,
    coalesce(list(sensor ORDER BY sensor) FILTER (is_numeric), []) AS num_sensors,
    coalesce(list(try_cast(cell AS DOUBLE) ORDER BY sensor) FILTER (is_numeric), []) AS num_values,
    coalesce(list(sensor ORDER BY sensor) FILTER (NOT is_numeric), []) AS text_sensors,
    coalesce(list(cell ORDER BY sensor) FILTER (NOT is_numeric), []) AS text_values
FROM (SELECT * FROM (SELECT DISTINCT turbine_id, ts FROM winners), kinds)
LEFT JOIN winners USING (turbine_id, ts, sensor)
GROUP BY turbine_id, ts
