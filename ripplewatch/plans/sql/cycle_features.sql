SELECT
    life_id, cycle_id,
    count(*) AS n_samples,
    avg(v_out) AS v_out_mean,
    list_stddev_samp(list(v_out)) AS v_out_std,
    avg(v_ripple_pkpk) AS v_ripple_pkpk_mean,
    avg(temp_heatsink) AS temp_heatsink_mean,
    rul
FROM rul_training_set
GROUP BY ALL
