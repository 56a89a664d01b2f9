WITH spans AS (
    SELECT turbine_id, main_status, ts,
        lead(ts) OVER (PARTITION BY turbine_id ORDER BY ts, line_id) AS until
    FROM valid_statuses
    WHERE main_status IS NOT NULL
), days AS (
    SELECT turbine_id, midnight::DATE AS status_date, main_status,
        sum(date_diff('second', greatest(ts, midnight), least(until, midnight + INTERVAL 1 DAY)))
            ::BIGINT AS status_seconds
    FROM (
        SELECT *, unnest(range(ts::DATE::TIMESTAMP, until, INTERVAL 1 DAY)) AS midnight FROM spans
    )
    GROUP BY ALL
)
SELECT *, status_seconds / sum(status_seconds) OVER (PARTITION BY turbine_id, status_date) AS share
FROM days
WHERE status_seconds > 0
