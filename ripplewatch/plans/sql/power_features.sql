SELECT
    device_id, seq,
    v_in * v_out / 24 AS p_in,
    v_out * i_load AS p_out,
    (temp_heatsink - 25) / nullif(p_out + 1e-6, 0) AS temp_rise_per_watt
FROM samples
