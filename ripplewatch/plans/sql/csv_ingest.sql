WITH parsed AS (
    SELECT
        *,
        [if(isfinite(x), x, NULL) FOR x IN [try_cast(field AS DOUBLE) FOR field IN fields]] AS number
    FROM capture_lines
    WHERE reason IS NULL
)
SELECT
    file_id, line_no, device_id,
    number[1] AS elapsed_s, number[2] AS v_in, number[3] AS v_out, number[4] AS i_load,
    number[5] AS v_ripple_pkpk, number[6] AS temp_heatsink,
    number[7] AS esr_internal_truth, number[8] AS r_ds_internal_truth,
    nullif(fields[9], '') AS fault_label
FROM parsed
