-- The deployed regressor's estimates for buffers that have all four features.
WITH RECURSIVE inputs AS MATERIALIZED (
    SELECT unit, seq, [v_out_mean, v_out_std, v_ripple_pkpk_mean, temp_heatsink_mean] AS x
    FROM any_buffers
    WHERE list_count(x) = 4
), walk AS (
    SELECT unit, seq, node_id
    FROM inputs JOIN tree_nodes ON model_name = 'regressor' AND node_depth = 0
    UNION ALL
    SELECT unit, seq, if(x[slot] <= threshold, left_id, right_id)
    FROM walk JOIN tree_nodes USING (node_id) JOIN inputs USING (unit, seq)
    WHERE NOT is_leaf
)
SELECT unit, seq, avg(leaf_value) AS rul_prediction, stddev_pop(leaf_value) AS rul_spread
FROM walk JOIN tree_nodes USING (node_id)
WHERE is_leaf
GROUP BY ALL
