SELECT turbine_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS predictions,
    max(proba) AS max_proba, closed_at IS NULL AS is_open
FROM (
    SELECT *,
        min(ts) FILTER (proba < 0.5) OVER (PARTITION BY turbine_id ORDER BY ts DESC) AS closed_at
    FROM stored_predictions
    WHERE NOT isnan(proba)
)
WHERE proba >= 0.5
GROUP BY turbine_id, closed_at
