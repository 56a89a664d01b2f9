WITH counted AS (
    SELECT * FROM valid_statuses QUALIFY line_id = max(line_id) OVER (PARTITION BY turbine_id, ts)
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY turbine_id ORDER BY ts)
        - row_number() OVER (PARTITION BY turbine_id, main_status, sub_status ORDER BY ts) AS island
    FROM counted
)
SELECT turbine_id, min(ts) AS start_ts,
    lead(min(ts)) OVER (PARTITION BY turbine_id ORDER BY min(ts)) AS end_ts,
    main_status, sub_status, count(*) AS records
FROM islands
GROUP BY turbine_id, main_status, sub_status, island
