WITH standardized AS (
    SELECT received_on, feature_name, (value - feature_mean) / feature_scale AS z
    FROM fleet_values JOIN fleet_frames USING (unit, seq) JOIN model_scaler USING (feature_name)
)
SELECT
    received_on, feature_name,
    count(*) AS n_rows,
    avg(z) AS mean_z,
    stddev_pop(z) AS std_z,
    count(*) FILTER (abs(z) > 3) / count(*) AS outlier_share
FROM standardized
GROUP BY ALL
