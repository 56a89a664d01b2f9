SELECT *
FROM (
    SELECT turbine_id, lag(r.ts) OVER (PARTITION BY turbine_id ORDER BY line_id) AS ts,
        line_id, r.ts AS own_ts, * EXCLUDE (turbine_id, ts, line_id, bucket)
    FROM valid_readings r
)
WHERE ts IS NOT NULL
QUALIFY line_id = min(line_id) OVER (PARTITION BY turbine_id, ts)
