WITH framed AS (
    SELECT
        device_id, seq,
        list(COLUMNS('^(v_out|i_load|v_ripple_pkpk|temp_heatsink)$'))
            OVER (PARTITION BY device_id ORDER BY seq ROWS 4 PRECEDING) AS '\1'
    FROM samples
)
SELECT
    device_id, seq,
    if(list_count(v_out) = 5, list_avg(v_out), NULL) AS v_out_mean_5,
    if(list_count(v_out) = 5, list_stddev_samp(v_out), NULL) AS v_out_std_5,
    v_out[-1] - v_out[-2] AS v_out_roc,
    if(list_count(i_load) = 5, list_avg(i_load), NULL) AS i_load_mean_5,
    if(list_count(i_load) = 5, list_stddev_samp(i_load), NULL) AS i_load_std_5,
    i_load[-1] - i_load[-2] AS i_load_roc,
    if(list_count(v_ripple_pkpk) = 5, list_avg(v_ripple_pkpk), NULL) AS v_ripple_pkpk_mean_5,
    if(list_count(v_ripple_pkpk) = 5, list_stddev_samp(v_ripple_pkpk), NULL) AS v_ripple_pkpk_std_5,
    v_ripple_pkpk[-1] - v_ripple_pkpk[-2] AS v_ripple_pkpk_roc,
    if(list_count(temp_heatsink) = 5, list_avg(temp_heatsink), NULL) AS temp_heatsink_mean_5,
    if(list_count(temp_heatsink) = 5, list_stddev_samp(temp_heatsink), NULL) AS temp_heatsink_std_5,
    temp_heatsink[-1] - temp_heatsink[-2] AS temp_heatsink_roc
FROM framed
