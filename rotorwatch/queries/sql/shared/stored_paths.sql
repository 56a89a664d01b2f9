-- Every node that a complete reading of the store passes, with the split that led there.
WITH RECURSIVE path AS (
    SELECT turbine_id, ts, tree_no, node_no, '' AS credited, 0::DOUBLE AS parent_rate
    FROM (
        SELECT turbine_id, ts
        FROM stored_records JOIN feature_names ON sensor = feature
        GROUP BY ALL
        HAVING count(num_value) = 10
    ), (SELECT tree_no, node_no FROM forest_nodes WHERE node_no = 0)
    UNION ALL
    SELECT p.turbine_id, p.ts, p.tree_no,
        if(r.num_value <= n.threshold, n.left_no, n.right_no), n.feature, n.rate
    FROM path p
    JOIN rated_nodes n ON n.tree_no = p.tree_no AND n.node_no = p.node_no AND n.left_no >= 0
    LEFT JOIN stored_records r
        ON r.turbine_id = p.turbine_id AND r.ts = p.ts AND r.sensor = n.feature
)
SELECT turbine_id, ts, credited, rate - parent_rate AS credit, rate, left_no < 0 AS is_leaf
FROM path JOIN rated_nodes USING (tree_no, node_no)
