WITH encoding AS (
    SELECT class_name AS fault_type, (row_number() OVER (ORDER BY class_name) - 1)::INT AS class_index
    FROM model_nodes
    WHERE model_name = 'classifier'
    GROUP BY class_name
)
SELECT
    unit AS device_id, seq,
    x[1] AS v_out, x[2] AS i_load, x[3] AS v_ripple_pkpk, x[4] AS temp_heatsink,
    x[5] AS p_out, x[6] AS temp_rise_per_watt,
    x[7] AS v_out_mean_10, x[8] AS v_out_std_10, x[9] AS v_out_roc,
    x[10] AS i_load_mean_10, x[11] AS i_load_std_10, x[12] AS i_load_roc,
    x[13] AS v_ripple_pkpk_mean_10, x[14] AS v_ripple_pkpk_std_10, x[15] AS v_ripple_pkpk_roc,
    x[16] AS temp_heatsink_mean_10, x[17] AS temp_heatsink_std_10, x[18] AS temp_heatsink_roc,
    anomaly_score,
    if(anomaly_score < 0, -1, 1) AS anomaly_flag,
    if(anomaly_score < 0, class_index, NULL) AS class_index,
    if(anomaly_score < 0, fault_type, NULL) AS fault_type,
    if(anomaly_score < 0, confidence, NULL) AS confidence
FROM fleet_vectors
JOIN fleet_scores USING (unit, seq)
JOIN fleet_diagnoses USING (unit, seq)
JOIN encoding USING (fault_type)
