SELECT turbine_id,
    count(*) FILTER (has_error AND is_fault) AS error_and_fault,
    count(*) FILTER (has_error AND NOT is_fault) AS error_only,
    count(*) FILTER (NOT has_error AND is_fault) AS fault_only,
    count(*) FILTER (NOT has_error AND NOT is_fault) AS neither
FROM (
    SELECT r.turbine_id, error_code IS DISTINCT FROM 0 AS has_error,
        episode_id IS NOT NULL AS is_fault
    FROM first_readings r
    LEFT JOIN episode_bounds e ON e.turbine_id = r.turbine_id AND ts BETWEEN start_ts AND end_ts
)
GROUP BY turbine_id
