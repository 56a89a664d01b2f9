SELECT turbine_id, start_ts, end_ts, count(*) AS messages
FROM episode_bounds JOIN valid_faults USING (turbine_id)
WHERE tick BETWEEN start_ts AND end_ts
GROUP BY ALL
