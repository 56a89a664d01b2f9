SELECT turbine_id, ts, proba
FROM merged_scores
ANTI JOIN stored_predictions USING (turbine_id, ts)
JOIN (
    SELECT turbine_id, max(ts) AS end_ts FROM merged_records WHERE sensor = 'logger_time'
    GROUP BY ALL
) USING (turbine_id)
LEFT JOIN prediction_marks USING (turbine_id)
WHERE coalesce(scored_until, TIMESTAMP '2000-01-01') < end_ts
    AND ts BETWEEN coalesce(scored_until, TIMESTAMP '2000-01-01') AND end_ts
