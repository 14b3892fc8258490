SELECT
    device_id, seq, received_at, fault_type, anomaly_score, confidence,
    'ALERT: ' || fault_type || ' detected! Anomaly Score: -' || abs(anomaly_score) AS message
FROM fleet_verdicts
WHERE color = 'red'
