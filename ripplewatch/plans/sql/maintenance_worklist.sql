WITH latest AS (
    SELECT * FROM batch_monitor
    WHERE status != 'Buffering'
    QUALIFY seq = max(seq) OVER (PARTITION BY device_id)
)
SELECT
    site,
    row_number() OVER (
        PARTITION BY site ORDER BY rul_prediction, anomaly_score, device_id
    )::INT AS priority,
    device_id, seq, status, fault_type, anomaly_score, rul_prediction
FROM latest JOIN designed_samples USING (device_id, seq)
QUALIFY priority <= 10
