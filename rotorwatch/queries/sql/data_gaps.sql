SELECT turbine_id, min(bucket) AS gap_start, max(bucket) AS gap_end, count(*) AS buckets
FROM (
    SELECT *,
        epoch(bucket) / 600 - row_number() OVER (PARTITION BY turbine_id ORDER BY bucket) AS run
    FROM bucket_grid
    ANTI JOIN (SELECT * FROM valid_readings WHERE logger_time IS NOT NULL)
        USING (turbine_id, bucket)
)
GROUP BY turbine_id, run
