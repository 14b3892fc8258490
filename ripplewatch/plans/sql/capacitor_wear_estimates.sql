SELECT
    device_id, received_on,
    count(*) AS n_samples,
    median(v_ripple_pkpk / ripple_current - 1 / (8 * capacitance * frequency)) AS esr_estimate,
    esr_estimate / esr AS esr_ratio,
    CASE WHEN esr_ratio >= 4 THEN 'failed' WHEN esr_ratio > 1.5 THEN 'degraded'
        ELSE 'healthy' END AS wear_state
FROM designed_samples JOIN expected_ripple USING (device_id, seq)
WHERE v_ripple_pkpk IS NOT NULL AND ripple_current > 0
GROUP BY device_id, received_on, esr
