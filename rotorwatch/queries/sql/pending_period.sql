WITH starts AS (
    SELECT turbine_id, coalesce(scored_until, TIMESTAMP '2000-01-01') AS start_ts
    FROM (SELECT DISTINCT turbine_id FROM sensor_store)
    FULL JOIN prediction_marks USING (turbine_id)
)
SELECT turbine_id,
    strftime(start_ts, '%Y-%m-%d %H:%M:%S') AS start_time,
    strftime(max(ts), '%Y-%m-%d %H:%M:%S') AS end_time,
    coalesce(start_ts < max(ts), false) AS has_work,
    count(*) FILTER (ts > start_ts) AS backlog
FROM starts LEFT JOIN (SELECT * FROM sensor_store WHERE sensor = 'logger_time') USING (turbine_id)
GROUP BY turbine_id, start_ts
