SELECT turbine_id, tick, faults, bool_or(fault = 'F1')::INTEGER AS has_exact
FROM episode_ticks JOIN valid_faults USING (turbine_id, tick)
WHERE regexp_matches(faults, 'F1')
GROUP BY ALL
