-- The deployed detector's scores of feature rows.
WITH RECURSIVE walk AS (
    SELECT unit, seq, node_id
    FROM any_vectors JOIN tree_nodes ON model_name = 'detector' AND node_depth = 0
    UNION ALL
    SELECT unit, seq, if(x[slot] <= threshold, left_id, right_id)
    FROM walk JOIN tree_nodes USING (node_id) JOIN any_vectors USING (unit, seq)
    WHERE NOT is_leaf
), further_splits AS (
    SELECT n, if(n <= 2, n - 1, 2 * (ln(n - 1) + 0.5772156649) - 2 * (n - 1) / n) AS c
    FROM (SELECT n_samples AS n FROM model_nodes UNION SELECT subsample_size FROM model_detector)
), paths AS (
    SELECT unit, seq, avg(node_depth + c ORDER BY tree_id) AS mean_path
    FROM walk JOIN tree_nodes USING (node_id) JOIN further_splits ON n = n_samples
    WHERE is_leaf
    GROUP BY ALL
)
SELECT unit, seq, -pow(2, -mean_path / c) AS raw_score, raw_score - score_offset AS anomaly_score
FROM paths, model_detector JOIN further_splits ON n = subsample_size
