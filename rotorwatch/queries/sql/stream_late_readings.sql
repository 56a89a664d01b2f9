SELECT line_id, turbine_id, ts,
    max(ts) OVER (PARTITION BY turbine_id ORDER BY line_id) AS high_water_ts,
    date_diff('second', ts, high_water_ts) AS late_seconds
FROM valid_readings
QUALIFY ts < high_water_ts
