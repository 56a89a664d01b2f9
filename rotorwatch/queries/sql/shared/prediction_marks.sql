-- The time of each turbine's latest prediction.
SELECT turbine_id, max(ts) AS scored_until FROM stored_predictions GROUP BY ALL
