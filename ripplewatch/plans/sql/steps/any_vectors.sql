-- Feature rows as lists, standardized by the deployed baseline.
SELECT unit, seq, list((value - feature_mean) / feature_scale ORDER BY feature_no) AS x
FROM any_values JOIN model_scaler USING (feature_name)
GROUP BY ALL
