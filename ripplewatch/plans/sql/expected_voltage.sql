SELECT
    device_id, seq, duty,
    v_in * duty - i_load * (duty * rds + dcr) AS v_expected,
    v_out / nullif(v_expected, 0) AS v_out_ratio
FROM designed_samples
