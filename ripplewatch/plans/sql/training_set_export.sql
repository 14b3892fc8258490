SELECT
    dataset,
    row_number() OVER (PARTITION BY dataset ORDER BY run_id, seq) - 1 AS row_no,
    run_id, seq,
    CASE WHEN isfinite(COLUMNS('^(elapsed_s|v_.*|i_load|temp_heatsink|.*_truth)$'))
        THEN COLUMNS('^(elapsed_s|v_.*|i_load|temp_heatsink|.*_truth)$') END AS '\1',
    nullif(fault_label, '') AS fault_label
FROM (SELECT 'healthy' AS dataset, * FROM healthy_runs UNION ALL SELECT 'faulty', * FROM fault_runs)
