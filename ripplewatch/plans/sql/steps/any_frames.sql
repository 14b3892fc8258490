-- The feature rows of a set of series. `features` is a struct, and `vector` the same as a list.
SELECT
    *,
    row_number() OVER along AS place,
    struct_pack(
        v_out, i_load, v_ripple_pkpk, temp_heatsink,
        p_out := v_out * i_load,
        temp_rise_per_watt := (temp_heatsink - 25) / (v_out * i_load + 1e-6),
        v_out_mean_10 := avg(v_out) OVER frame,
        v_out_std_10 := list_stddev_samp(list(v_out) OVER frame),
        v_out_roc := v_out - lag(v_out) OVER along,
        i_load_mean_10 := avg(i_load) OVER frame,
        i_load_std_10 := list_stddev_samp(list(i_load) OVER frame),
        i_load_roc := i_load - lag(i_load) OVER along,
        v_ripple_pkpk_mean_10 := avg(v_ripple_pkpk) OVER frame,
        v_ripple_pkpk_std_10 := list_stddev_samp(list(v_ripple_pkpk) OVER frame),
        v_ripple_pkpk_roc := v_ripple_pkpk - lag(v_ripple_pkpk) OVER along,
        temp_heatsink_mean_10 := avg(temp_heatsink) OVER frame,
        temp_heatsink_std_10 := list_stddev_samp(list(temp_heatsink) OVER frame),
        temp_heatsink_roc := temp_heatsink - lag(temp_heatsink) OVER along
    ) AS features
FROM any_series
WINDOW along AS (PARTITION BY unit ORDER BY seq), frame AS (along ROWS 9 PRECEDING)
QUALIFY count(v_out + i_load + v_ripple_pkpk + temp_heatsink) OVER frame = 10
    AND v_out * i_load + 1e-6 != 0
