SELECT
    ingest_id, device_id, seq, received_at, fault_type, anomaly_score,
    'ALERT: ' || fault_type || ' detected! Anomaly Score: -' || abs(anomaly_score) AS message
FROM live_verdicts
WHERE color = 'red' AND place % 10 = 0
