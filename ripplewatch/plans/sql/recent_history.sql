SELECT
    device_id, seq,
    row_number() OVER (PARTITION BY device_id ORDER BY seq DESC)::INT AS recency,
    elapsed_s, v_in, v_out, i_load, v_ripple_pkpk, temp_heatsink
FROM samples
QUALIFY recency <= 200
