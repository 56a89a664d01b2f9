-- Fault ticks with their codes, numbered into episodes.
SELECT *,
    (count(*) FILTER (seconds_since_previous > 21600)
        OVER (PARTITION BY turbine_id ORDER BY tick)) AS episode_id
FROM (
    SELECT turbine_id, tick,
        string_agg(fault, ',' ORDER BY first_line) AS faults,
        date_diff('second', lag(tick) OVER (PARTITION BY turbine_id ORDER BY tick), tick)
            AS seconds_since_previous
    FROM (SELECT turbine_id, tick, fault, min(line_id) AS first_line FROM valid_faults GROUP BY ALL)
    GROUP BY turbine_id, tick
)
