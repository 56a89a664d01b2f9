-- The predictions that have a probability, and whether they lie in an episode.
SELECT p.turbine_id, ts, proba, (episode_id IS NOT NULL)::INTEGER AS is_fault
FROM stored_predictions p
LEFT JOIN episode_bounds e ON e.turbine_id = p.turbine_id AND ts BETWEEN start_ts AND end_ts
WHERE NOT isnan(proba)
