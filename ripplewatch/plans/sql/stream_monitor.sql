SELECT
    ingest_id, device_id, seq, status, color, anomaly_score, fault_type, confidence, rul_prediction
FROM live_verdicts
UNION ALL BY NAME
SELECT
    ingest_id, device_id, seq, 'Processing...' AS status, 'gray' AS color,
    'stale sample: the device had already reached seq ' || highest_seq_before AS debug
FROM arrivals
WHERE is_stale
