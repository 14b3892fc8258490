-- The monitor's verdict for every sample of a set of series.
SELECT
    input.*,
    CASE WHEN NOT is_ready THEN 'Buffering' WHEN score.anomaly_score < 0 THEN 'Fault Detected'
        ELSE 'Healthy' END AS status,
    CASE status WHEN 'Buffering' THEN 'gray' WHEN 'Healthy' THEN 'green' ELSE 'red' END AS color,
    round_even(score.anomaly_score * 1000, 0) / 1000 AS anomaly_score,
    CASE color WHEN 'green' THEN 'None' WHEN 'red' THEN diagnosis.fault_type END AS fault_type,
    if(color = 'red', round_even(diagnosis.confidence * 100, 0) / 100, NULL) AS confidence,
    if(is_ready, round_even(estimate.rul_prediction * 10, 0) / 10, NULL) AS rul_prediction
FROM any_inputs AS input
LEFT JOIN any_scores AS score ON score.unit = input.unit AND score.seq = feature_seq
LEFT JOIN any_diagnoses AS diagnosis ON diagnosis.unit = input.unit AND diagnosis.seq = feature_seq
LEFT JOIN any_estimates AS estimate ON estimate.unit = input.unit AND estimate.seq = input.seq
