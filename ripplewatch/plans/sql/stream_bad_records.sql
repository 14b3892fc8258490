SELECT
    ingest_id, device_id, seq,
    if(is_stale, 'stale', 'bad_reading') AS reason,
    concat_ws(
        ',',
        if(v_out IS NULL, 'v_out', NULL),
        if(i_load IS NULL, 'i_load', NULL),
        if(v_ripple_pkpk IS NULL, 'v_ripple_pkpk', NULL),
        if(temp_heatsink IS NULL, 'temp_heatsink', NULL)
    ) AS bad_sensors,
    highest_seq_before
FROM arrivals
WHERE is_stale OR bad_sensors != ''
