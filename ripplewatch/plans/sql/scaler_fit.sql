SELECT
    feature_name, feature_no,
    count(*) AS n_rows,
    avg(value) AS feature_mean,
    if(min(value) = max(value), 1, stddev_pop(value)) AS feature_scale
FROM healthy_values JOIN (SELECT feature_name, feature_no FROM model_scaler) USING (feature_name)
GROUP BY ALL
