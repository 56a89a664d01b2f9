SELECT *
FROM episode_bounds
JOIN (
    SELECT turbine_id, episode_id, string_agg(fault, ',' ORDER BY tick, line_id) AS faults
    FROM (
        SELECT *
        FROM valid_faults JOIN episode_ticks USING (turbine_id, tick)
        QUALIFY row_number() OVER (
            PARTITION BY turbine_id, episode_id, fault ORDER BY tick, line_id) = 1
    )
    GROUP BY turbine_id, episode_id
) USING (turbine_id, episode_id)
