SELECT e.turbine_id, episode_id, start_ts, count(proba) AS predictions, max(proba) AS max_proba,
    min(ts) FILTER (proba >= 0.5) AS first_alert_ts,
    date_sub('second', first_alert_ts, start_ts) AS lead_seconds
FROM episode_bounds e
LEFT JOIN labelled_predictions p
    ON p.turbine_id = e.turbine_id AND ts BETWEEN start_ts - INTERVAL 1 HOUR AND end_ts
GROUP BY e.turbine_id, episode_id, start_ts
