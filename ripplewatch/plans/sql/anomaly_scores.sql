SELECT unit AS device_id, seq, raw_score, anomaly_score, if(anomaly_score < 0, -1, 1) AS anomaly_flag
FROM fleet_scores
