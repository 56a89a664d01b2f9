SELECT line_id, turbine_id, ts, fault,
    date_diff('second', lag(ts) OVER (PARTITION BY turbine_id ORDER BY line_id), ts)
        AS seconds_since_previous
FROM valid_faults
