SELECT device_id, seq, n_buffered, v_out_mean, v_out_std, v_ripple_pkpk_mean, temp_heatsink_mean
FROM fleet_buffers
WHERE n_buffered >= 11
