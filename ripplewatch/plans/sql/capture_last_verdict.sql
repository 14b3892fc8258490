SELECT
    file_id, upload.device_id, uploaded_at, ingest_id, seq, received_at,
    (epoch_us(uploaded_at) - epoch_us(received_at)) / 1e6 AS age_s,
    status, anomaly_score, fault_type, confidence, rul_prediction
FROM csv_files AS upload
LEFT JOIN live_verdicts AS verdict
    ON verdict.device_id = upload.device_id AND received_at <= uploaded_at
QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY received_at DESC, ingest_id DESC) = 1
