SELECT line_id, turbine_id, episode_id, ts,
    CASE WHEN ts < start_ts THEN 'before' WHEN ts > end_ts THEN 'after' ELSE 'during' END AS phase,
    date_diff('second', start_ts, ts) AS offset_seconds, main_status, sub_status, status_text
FROM valid_statuses JOIN episode_bounds USING (turbine_id)
WHERE ts BETWEEN start_ts - INTERVAL 1 HOUR AND end_ts + INTERVAL 1 HOUR
