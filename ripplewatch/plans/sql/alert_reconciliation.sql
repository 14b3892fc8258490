SELECT
    live.device_id, live.seq, ingest_id,
    CASE WHEN live.color != 'red' THEN 'missed' WHEN final.color != 'red' THEN 'withdrawn'
        ELSE 'renamed' END AS correction,
    live.status AS live_status, live.fault_type AS live_fault_type,
    final.status, final.fault_type, final.anomaly_score
FROM stream_monitor AS live JOIN fleet_verdicts AS final USING (ingest_id)
WHERE 'red' IN (live.color, final.color)
    AND (live.color != final.color OR live.fault_type != final.fault_type)
