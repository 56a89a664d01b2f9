SELECT log_name, line_id, turbine_id, date_time,
    CASE
        WHEN coalesce(date_time, '') = '' THEN 'no_time'
        WHEN ts IS NULL THEN 'bad_time'
        ELSE 'no_code'
    END AS reason
FROM (
    SELECT 'scada_raw' AS log_name, * FROM scada_lines
    UNION ALL BY NAME
    SELECT 'status_log' AS log_name, * FROM status_lines
    UNION ALL BY NAME
    SELECT 'fault_log' AS log_name, * FROM fault_lines
)
WHERE ts IS NULL OR (log_name = 'fault_log' AND coalesce(fault, '') = '')
