SELECT raw_name, sensor,
    CASE WHEN all_integers THEN 'int64' WHEN has_text THEN 'object' ELSE 'float64' END AS dtype,
    CASE WHEN all_integers THEN 'INTEGER' WHEN has_text THEN 'TEXT' ELSE 'NUMERIC' END
        AS storage_type,
    count(*) AS files
FROM (SELECT unnest(raw_names) AS raw_name, unnest(sensors) AS sensor FROM accepted_files)
LEFT JOIN (
    SELECT sensor,
        bool_and(regexp_full_match(cell, '-?\d{1,18}')) AS all_integers,
        bool_or(NOT is_missing AND NOT is_number) AS has_text
    FROM uploaded_cells
    GROUP BY ALL
) USING (sensor)
GROUP BY ALL
