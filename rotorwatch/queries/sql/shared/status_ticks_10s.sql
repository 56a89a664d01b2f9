-- The status in force on every 10-second tick.
SELECT turbine_id, tick,
    last_value(main_status IGNORE NULLS) OVER earlier AS main_status,
    last_value(sub_status IGNORE NULLS) OVER earlier AS sub_status,
    last_value(status_record_id IGNORE NULLS) OVER earlier AS status_record_id
FROM (
    SELECT turbine_id,
        unnest(generate_series(min(tick_10s), max(tick_10s), INTERVAL 10 SECOND)) AS tick
    FROM valid_statuses
    GROUP BY turbine_id
)
LEFT JOIN (
    SELECT *, tick_10s AS tick
    FROM valid_statuses
    QUALIFY line_id = max(line_id) OVER (PARTITION BY turbine_id, tick_10s)
) USING (turbine_id, tick)
WINDOW earlier AS (PARTITION BY turbine_id ORDER BY tick)
