SELECT line_id, turbine_id, ts, status_record_id, main_status, sub_status,
    date_diff('second', ts, lead(ts) OVER (PARTITION BY turbine_id ORDER BY line_id))
        AS duration_seconds,
    duration_seconds / 60 AS duration_minutes
FROM valid_statuses
