SELECT DISTINCT
    run_id AS unit, seq, fault_label,
    CASE WHEN isfinite(COLUMNS('^(v_.*|i_load|temp_heatsink)$'))
        THEN COLUMNS('^(v_.*|i_load|temp_heatsink)$') END AS '\1'
FROM fault_runs
