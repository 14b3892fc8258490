WITH swings AS (
    SELECT sample.*, (v_in - v_expected) * sample.duty / (inductance * frequency) AS swing
    FROM designed_samples AS sample JOIN expected_voltage USING (device_id, seq)
)
SELECT
    device_id, seq,
    if(swing < 0, 0, swing) AS ripple_current,
    ripple_current * esr + ripple_current / (8 * capacitance * frequency) AS ripple_expected,
    v_ripple_pkpk / nullif(ripple_expected, 0) AS ripple_ratio
FROM swings
