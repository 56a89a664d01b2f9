SELECT episode_id, min(tick) AS start_ts, max(tick) AS end_ts,
    count(DISTINCT tick) AS ticks, count(DISTINCT turbine_id) AS turbines
FROM (
    SELECT *, count(*) FILTER (opens) OVER (ORDER BY tick) AS episode_id
    FROM (
        SELECT *, tick > lag(tick) OVER (ORDER BY tick) + INTERVAL 6 HOUR AS opens FROM valid_faults
    )
)
GROUP BY episode_id
