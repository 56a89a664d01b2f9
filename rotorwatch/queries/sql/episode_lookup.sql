SELECT turbine_id, tick, episode_id, faults, start_ts, end_ts
FROM episode_ticks JOIN episode_bounds USING (turbine_id, episode_id)
WHERE episode_id = 3
