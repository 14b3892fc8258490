SELECT
    device_id, seq, elapsed_s, v_in, v_out, i_load,
    v_ripple_pkpk * 1000 AS ripple_mv,
    temp_heatsink,
    temp_heatsink > 85 AS is_overtemp
FROM samples
