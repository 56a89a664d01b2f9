SELECT row_number() OVER (ORDER BY line_id) - 1 AS seq_no,
    line_id, turbine_id, ts, main_status, sub_status, status_text
FROM valid_statuses
QUALIFY seq_no BETWEEN 940 AND 979
