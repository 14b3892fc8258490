SELECT
    device_id, received_on,
    count(*) AS n_samples,
    median(((v_in * duty - v_out) / i_load - dcr) / duty) AS rds_estimate,
    rds_estimate / rds AS rds_ratio,
    rds_ratio > 1.3 AS is_degraded
FROM designed_samples
WHERE i_load >= 3 AND duty > 0 AND v_in + v_out IS NOT NULL
GROUP BY device_id, received_on, rds
