-- The first line for each turbine and time.
SELECT *
FROM valid_readings
QUALIFY line_id = min(line_id) OVER (PARTITION BY turbine_id, ts)
