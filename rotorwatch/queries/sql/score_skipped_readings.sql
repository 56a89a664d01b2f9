SELECT turbine_id, ts, proba
FROM stored_scores
ANTI JOIN stored_predictions USING (turbine_id, ts)
JOIN prediction_marks USING (turbine_id)
WHERE ts < scored_until
