SELECT *
FROM stored_scores
SEMI JOIN (
    SELECT turbine_id, ts FROM feature_records GROUP BY ALL HAVING count(*) = 10
) USING (turbine_id, ts)
