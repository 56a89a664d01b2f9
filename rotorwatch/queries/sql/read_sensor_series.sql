SELECT turbine_id, ts, row_number() OVER (PARTITION BY turbine_id ORDER BY ts) - 1 AS seq_no,
    num_value
FROM stored_records
WHERE sensor = 'ambient_temp'
