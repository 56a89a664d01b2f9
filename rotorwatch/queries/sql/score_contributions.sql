SELECT turbine_id, ts, feature, coalesce(total_credit, 0) / trees AS contribution, proba
FROM (
    SELECT *
    FROM feature_names, (
        SELECT turbine_id, ts, avg(rate) AS proba, count(*) AS trees
        FROM stored_paths
        WHERE is_leaf
        GROUP BY ALL
    )
)
LEFT JOIN (
    SELECT turbine_id, ts, credited AS feature, sum(credit) AS total_credit
    FROM stored_paths
    GROUP BY ALL
) USING (turbine_id, ts, feature)
WHERE proba >= 0.5
