SELECT DISTINCT proba AS threshold,
    (sum(is_fault) OVER (ORDER BY proba DESC))::BIGINT AS true_alerts,
    (sum(1 - is_fault) OVER (ORDER BY proba DESC))::BIGINT AS false_alerts,
    true_alerts / (true_alerts + false_alerts) AS alert_precision,
    true_alerts / nullif(sum(is_fault) OVER (), 0) AS alert_recall
FROM labelled_predictions
