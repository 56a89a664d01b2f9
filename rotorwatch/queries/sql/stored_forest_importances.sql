WITH nodes AS (
    SELECT *, 2 * n_normal::DOUBLE * n_fault / (n_normal + n_fault) AS impurity FROM forest_nodes
), splits AS (
    SELECT n.tree_no, n.feature, n.impurity - l.impurity - r.impurity AS gain,
        sum(gain) OVER (PARTITION BY n.tree_no) AS tree_gain
    FROM nodes n
    JOIN nodes l ON l.tree_no = n.tree_no AND l.node_no = n.left_no
    JOIN nodes r ON r.tree_no = n.tree_no AND r.node_no = n.right_no
    QUALIFY tree_gain > 0
)
SELECT feature, feature_no,
    coalesce(sum(gain / tree_gain) / (SELECT count(DISTINCT tree_no) FROM splits), 0) AS importance
FROM (SELECT * FROM feature_names UNION ALL SELECT 'has_missing', 10)
LEFT JOIN splits USING (feature)
GROUP BY feature, feature_no
