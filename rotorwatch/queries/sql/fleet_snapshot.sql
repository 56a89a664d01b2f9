SELECT *
FROM (SELECT turbine_id, max(ts) AS reading_ts FROM sensor_store GROUP BY ALL)
FULL JOIN (
    SELECT DISTINCT ON (turbine_id) turbine_id, ts AS status_ts, main_status, sub_status
    FROM valid_statuses
    ORDER BY ts DESC, line_id DESC
) USING (turbine_id)
FULL JOIN (
    SELECT DISTINCT ON (turbine_id) turbine_id, ts AS fault_ts, fault
    FROM valid_faults
    ORDER BY ts DESC, line_id DESC
) USING (turbine_id)
FULL JOIN (
    SELECT DISTINCT ON (turbine_id) turbine_id, ts AS proba_ts,
        if(isnan(proba), NULL, proba) AS proba
    FROM stored_predictions
    ORDER BY ts DESC
) USING (turbine_id)
