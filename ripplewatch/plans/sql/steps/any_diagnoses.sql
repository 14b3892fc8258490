-- The deployed classifier's most probable class for feature rows.
WITH RECURSIVE walk AS (
    SELECT unit, seq, node_id
    FROM any_vectors JOIN tree_nodes ON model_name = 'classifier' AND node_depth = 0
    UNION ALL
    SELECT unit, seq, if(x[slot] <= threshold, left_id, right_id)
    FROM walk JOIN tree_nodes USING (node_id) JOIN any_vectors USING (unit, seq)
    WHERE NOT is_leaf
), margins AS (
    SELECT unit, seq, class_name, sum(leaf_value) AS margin
    FROM walk JOIN tree_nodes USING (node_id)
    WHERE is_leaf
    GROUP BY ALL
)
SELECT
    unit, seq,
    first(class_name ORDER BY margin DESC, class_name) AS fault_type,
    max(exp(margin)) / sum(exp(margin)) AS confidence
FROM margins
GROUP BY ALL
