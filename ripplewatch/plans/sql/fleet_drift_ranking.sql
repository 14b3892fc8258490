WITH newest AS (
    SELECT *, abs((value - feature_mean) / feature_scale) AS abs_z
    FROM fleet_values JOIN scaler_fit USING (feature_name)
    QUALIFY row_number() OVER (PARTITION BY unit ORDER BY seq DESC, abs_z DESC, feature_no) = 1
)
SELECT
    unit AS device_id, seq, feature_name AS top_feature, abs_z AS max_abs_z,
    row_number() OVER (ORDER BY round(abs_z, 4) DESC, unit) AS drift_rank
FROM newest
