SELECT
    device_id, seq,
    coalesce(esr_internal_truth / esr, 1) AS esr_ratio,
    coalesce(r_ds_internal_truth / rds, 1) AS rds_ratio,
    CASE
        WHEN esr_ratio > 1.5 THEN 'Capacitor_Degradation'
        WHEN rds_ratio > 1.3 THEN 'MOSFET_Degradation'
        WHEN temp_heatsink > 85 THEN 'Overheat'
        ELSE 'Healthy'
    END AS fault_label
FROM designed_samples
