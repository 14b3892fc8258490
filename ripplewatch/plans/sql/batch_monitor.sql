SELECT device_id, seq, status, color, anomaly_score, fault_type, confidence, rul_prediction
FROM fleet_verdicts
