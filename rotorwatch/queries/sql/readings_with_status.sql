SELECT r.line_id, r.turbine_id, r.ts, s.line_id AS status_line_id, s.ts AS status_ts,
    main_status, sub_status, date_diff('second', s.ts, r.ts) AS status_age_seconds
FROM valid_readings r
ASOF LEFT JOIN (
    SELECT * FROM valid_statuses QUALIFY line_id = max(line_id) OVER (PARTITION BY turbine_id, ts)
) s ON s.turbine_id = r.turbine_id AND r.ts >= s.ts
