SELECT
    device_id, seq,
    coalesce(printf('%.2fV', round_even(v_out * 100, 0)::BIGINT / 100), 'N/A') AS voltage_text,
    coalesce(printf('%.2fA', round_even(i_load * 100, 0)::BIGINT / 100), 'N/A') AS current_text,
    coalesce(printf('%.1f°C', round_even(temp_heatsink * 10, 0)::BIGINT / 10), 'N/A') AS temp_text,
    coalesce(printf('%.1f', rul_prediction), 'N/A') AS rul_text,
    status || coalesce(': ' || nullif(fault_type, 'None'), '') AS status_text,
    coalesce(confidence::VARCHAR, '') AS confidence_text,
    color = 'green' AS is_healthy
FROM live_verdicts
QUALIFY seq = max(seq) OVER (PARTITION BY device_id)
