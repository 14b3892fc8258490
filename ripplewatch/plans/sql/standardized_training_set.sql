WITH standardized AS (
    SELECT unit, seq, list((value - feature_mean) / feature_scale ORDER BY feature_no) AS z
    FROM faulty_values JOIN scaler_fit USING (feature_name)
    GROUP BY ALL
)
SELECT
    unit AS run_id, seq, fault_label, class_index,
    z[1] AS v_out, z[2] AS i_load, z[3] AS v_ripple_pkpk, z[4] AS temp_heatsink,
    z[5] AS p_out, z[6] AS temp_rise_per_watt,
    z[7] AS v_out_mean_10, z[8] AS v_out_std_10, z[9] AS v_out_roc,
    z[10] AS i_load_mean_10, z[11] AS i_load_std_10, z[12] AS i_load_roc,
    z[13] AS v_ripple_pkpk_mean_10, z[14] AS v_ripple_pkpk_std_10, z[15] AS v_ripple_pkpk_roc,
    z[16] AS temp_heatsink_mean_10, z[17] AS temp_heatsink_std_10, z[18] AS temp_heatsink_roc
FROM standardized JOIN faulty_frames USING (unit, seq) JOIN label_encoding USING (fault_label)
