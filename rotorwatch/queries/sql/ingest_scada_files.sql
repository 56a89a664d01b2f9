SELECT turbine_id, sensor, ts,
    CASE WHEN is_numeric AND NOT is_missing THEN try_cast(cell AS DOUBLE) END AS num_value,
    CASE WHEN NOT is_numeric AND NOT is_missing THEN cell END AS text_value
FROM (
    SELECT *, bool_and(is_missing OR is_number) OVER (PARTITION BY sensor) AS is_numeric
    FROM uploaded_cells
)
WHERE sensor <> 'datetime'
QUALIFY row_number() OVER (PARTITION BY turbine_id, sensor, ts ORDER BY file_id, line_no) = 1
