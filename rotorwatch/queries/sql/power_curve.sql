SELECT r.turbine_id, floor(wec_ava_windspeed * 2 + 0.5) / 2 AS wind_speed,
    count(*) AS readings, avg(grid_power) AS mean_power,
    sum(sum(grid_power)) OVER same_wind / sum(count(*)) OVER same_wind AS fleet_power,
    mean_power / nullif(fleet_power, 0) AS relative_power
FROM stored_readings r
ANTI JOIN episode_bounds e ON e.turbine_id = r.turbine_id AND ts BETWEEN start_ts AND end_ts
WHERE wec_ava_windspeed IS NOT NULL AND grid_power IS NOT NULL
GROUP BY r.turbine_id, wind_speed
WINDOW same_wind AS (PARTITION BY wind_speed)
