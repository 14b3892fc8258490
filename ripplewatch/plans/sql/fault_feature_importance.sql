-- Each tree is walked as it is (zeroed = 0), and once more for every feature that it splits on.
WITH RECURSIVE variants AS (
    SELECT DISTINCT tree_id, coalesce(slot, 0) AS zeroed
    FROM tree_nodes
    WHERE model_name = 'classifier'
), walk AS (
    SELECT unit, seq, zeroed, node_id
    FROM faulty_vectors, variants JOIN tree_nodes USING (tree_id)
    WHERE node_depth = 0
    UNION ALL
    SELECT unit, seq, zeroed, if(if(slot = zeroed, 0, x[slot]) <= threshold, left_id, right_id)
    FROM walk JOIN tree_nodes USING (node_id) JOIN faulty_vectors USING (unit, seq)
    WHERE NOT is_leaf
), leaves AS (
    SELECT unit, seq, zeroed, class_name, tree_id, leaf_value
    FROM walk JOIN tree_nodes USING (node_id)
    WHERE is_leaf
), margins AS (
    SELECT unit, seq, class_name, sum(leaf_value) AS margin
    FROM leaves
    WHERE zeroed = 0
    GROUP BY ALL
), shifts AS (
    SELECT
        unit, seq, class_name,
        changed.zeroed - 1 AS feature_no,
        sum(changed.leaf_value - plain.leaf_value) AS shift
    FROM leaves AS changed JOIN leaves AS plain USING (unit, seq, class_name, tree_id)
    WHERE plain.zeroed = 0
    GROUP BY ALL
), ablated AS (
    SELECT
        unit, seq, feature_name, feature_no,
        first(class_name ORDER BY margin + coalesce(shift, 0) DESC, class_name) AS new_type
    FROM (SELECT *, unnest(range(18)) AS feature_no FROM margins)
    JOIN model_scaler USING (feature_no)
    LEFT JOIN shifts USING (unit, seq, class_name, feature_no)
    GROUP BY ALL
)
SELECT
    feature_name,
    count(*) AS n_rows,
    count(*) FILTER (new_type != fault_type) AS n_changed,
    (count(*) FILTER (fault_type = fault_label) - count(*) FILTER (new_type = fault_label))
        / count(*) AS accuracy_drop,
    row_number() OVER (ORDER BY accuracy_drop DESC, feature_no)::INT AS importance_rank
FROM ablated JOIN faulty_diagnoses USING (unit, seq) JOIN faulty_frames USING (unit, seq)
WHERE fault_label IS NOT NULL
GROUP BY feature_name, feature_no
