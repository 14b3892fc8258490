WITH labelled AS (
    SELECT
        *,
        min(seq) FILTER (fault_label != 'Healthy') OVER (PARTITION BY device_id) AS onset_seq,
        color = 'red' AND seq >= onset_seq AS detects
    FROM fleet_verdicts JOIN rule_labels USING (device_id, seq)
)
SELECT
    device_id, onset_seq,
    min(fault_label) FILTER (seq = onset_seq) AS onset_label,
    min(seq) FILTER (detects) AS detected_seq,
    arg_min(fault_type, seq) FILTER (detects) AS detected_type,
    min(place) FILTER (detects) - min(place) FILTER (seq = onset_seq) AS delay_samples,
    count(*) FILTER (color = 'red' AND seq < onset_seq) AS n_early_alarms
FROM labelled
WHERE onset_seq IS NOT NULL
GROUP BY device_id, onset_seq
