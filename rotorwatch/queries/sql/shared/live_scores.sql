-- The readings that live scoring must reach, with their probability once all is delivered. One that
-- the store already held in part may be scored, as null, before a delivery completes it.
SELECT turbine_id, ts, merged.proba, earlier.ts IS NOT NULL AND earlier.proba IS NULL AS may_be_null
FROM merged_scores merged
LEFT JOIN stored_scores earlier USING (turbine_id, ts)
ANTI JOIN stored_predictions USING (turbine_id, ts)
LEFT JOIN (
    SELECT turbine_id, max(ts) AS end_ts FROM merged_records WHERE sensor = 'logger_time'
    GROUP BY ALL
) USING (turbine_id)
LEFT JOIN prediction_marks USING (turbine_id)
WHERE ts <= greatest(scored_until, end_ts)
