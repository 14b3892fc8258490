WITH alarms AS (
    SELECT fault_label, color = 'red' AS by_model, coalesce(temp_heatsink > 85, false) AS by_limit
    FROM fleet_verdicts JOIN rule_labels USING (device_id, seq)
    WHERE status != 'Buffering' AND esr_internal_truth + r_ds_internal_truth IS NOT NULL
)
SELECT
    fault_label,
    count(*) AS n_samples,
    count(*) FILTER (by_model AND by_limit) AS n_both,
    count(*) FILTER (by_model AND NOT by_limit) AS n_model_only,
    count(*) FILTER (NOT by_model AND by_limit) AS n_limit_only,
    count(*) FILTER (NOT by_model AND NOT by_limit) AS n_neither
FROM alarms
GROUP BY ALL
