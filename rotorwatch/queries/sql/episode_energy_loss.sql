WITH binned AS (
    SELECT r.turbine_id, episode_id, grid_power,
        avg(grid_power) FILTER (episode_id IS NULL)
            OVER (PARTITION BY floor(wec_ava_windspeed * 2 + 0.5)) AS expected_power
    FROM stored_readings r
    LEFT JOIN episode_bounds e ON e.turbine_id = r.turbine_id AND ts BETWEEN start_ts AND end_ts
    WHERE isfinite(wec_ava_windspeed) AND isfinite(grid_power)
)
SELECT turbine_id, episode_id, date_diff('second', start_ts, end_ts) AS fault_seconds,
    count(expected_power) AS readings,
    avg(expected_power) * fault_seconds / 3600 AS expected_kwh,
    avg(grid_power) FILTER (expected_power IS NOT NULL) * fault_seconds / 3600 AS produced_kwh,
    expected_kwh - produced_kwh AS lost_kwh
FROM episode_bounds
LEFT JOIN binned USING (turbine_id, episode_id)
GROUP BY turbine_id, episode_id, start_ts, end_ts
