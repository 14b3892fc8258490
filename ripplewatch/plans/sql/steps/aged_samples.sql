-- The samples of the life tests, once each and cleaned.
SELECT DISTINCT
    life_id, seq, cycle_id, logged_at,
    CASE WHEN isfinite(COLUMNS('^(elapsed_s|v_.*|i_load|temp_heatsink|.*_truth)$'))
        THEN COLUMNS('^(elapsed_s|v_.*|i_load|temp_heatsink|.*_truth)$') END AS '\1'
FROM life_samples
