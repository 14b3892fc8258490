SELECT
    device_id, seq, sampled_at, received_at, v_in, v_out, i_load, v_ripple_pkpk, temp_heatsink,
    last_feature_seq
FROM samples
LEFT JOIN (SELECT device_id, max(seq) AS last_feature_seq FROM fleet_frames GROUP BY ALL)
    USING (device_id)
QUALIFY seq = max(seq) OVER (PARTITION BY device_id)
