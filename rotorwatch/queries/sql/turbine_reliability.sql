SELECT turbine_id, count(*) AS episodes, sum(seconds)::BIGINT AS fault_seconds,
    max(seconds) AS longest_seconds, avg(seconds) AS mean_fault_seconds,
    avg(calm_seconds) AS mean_calm_seconds
FROM (
    SELECT turbine_id, date_diff('second', start_ts, end_ts) AS seconds,
        date_diff('second', end_ts, lead(start_ts) OVER (PARTITION BY turbine_id ORDER BY start_ts))
            AS calm_seconds
    FROM episode_bounds
)
GROUP BY turbine_id
