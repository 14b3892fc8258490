-- Telemetry as it landed, with NaN and infinities as null.
SELECT
    ingest_id, device_id, seq, sampled_at, received_at,
    CASE WHEN isfinite(COLUMNS('^(elapsed_s|v_.*|i_load|temp_heatsink|.*_truth|duty_cycle)$'))
        THEN COLUMNS('^(elapsed_s|v_.*|i_load|temp_heatsink|.*_truth|duty_cycle)$') END AS '\1'
FROM telemetry
