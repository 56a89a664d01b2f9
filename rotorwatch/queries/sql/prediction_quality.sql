SELECT *
FROM (
    SELECT turbine_id, count(*) AS predictions, sum(is_fault)::BIGINT AS faulty,
        avg((proba - is_fault) ** 2) AS brier
    FROM labelled_predictions
    GROUP BY turbine_id
)
LEFT JOIN (
    SELECT turbine_id, avg((sign(faulty.proba - normal.proba) + 1) / 2) AS auc
    FROM labelled_predictions faulty JOIN labelled_predictions normal USING (turbine_id)
    WHERE faulty.is_fault = 1 AND normal.is_fault = 0
    GROUP BY turbine_id
) USING (turbine_id)
