SELECT turbine_id, ts AS status_ts, line_id, main_status, sub_status, status_text,
    count(*) OVER (PARTITION BY turbine_id) AS messages
FROM valid_statuses
QUALIFY row_number() OVER (PARTITION BY turbine_id ORDER BY ts DESC, line_id DESC) = 1
